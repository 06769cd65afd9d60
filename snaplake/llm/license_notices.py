"""Standard notices, names and tags of common licenses, by SPDX identifier.

Words between ``[[`` and ``]]`` distinguish a license from similar ones and must match exactly.
"""

from collections.abc import Iterator

# The recommended GNU header template, and the name and version of each GNU license.
_GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the "
    "[[{name}]] as published by the Free Software Foundation, either [[version {version} of]] the "
    "License, or (at your option) any later version."
)
_GNU_WARRANTY = (
    " This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
    "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See "
    "the {name} for more details. You should have received a copy of the {name} along with this "
    "{work}."
)
_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3", "program"),
    "GPL-2.0": ("GNU General Public License", "2", "program"),
    "GPL-3.0": ("GNU General Public License", "3", "program"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "library"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "library"),
}

# The six Creative Commons licenses and their versions.
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Sections of the BSD licenses.
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
    "[[endorse or promote]] products derived from this software without specific prior written "
    "permission. "
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS '
    "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED "
    "AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED "
    "OF THE POSSIBILITY OF SUCH DAMAGE."
)

# The opening of the MIT license, which is often quoted on its own.
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    'and associated documentation files (the "Software"), to deal in the Software without '
    "restriction"
)

# Full notices and common short references for the remaining licenses.
_OTHER_NOTICES = (
    (
        "Apache-2.0",
        'Licensed under the [[Apache License, Version 2.0]] (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        'in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License.",
    ),
    ("Apache-2.0", "[[Apache License, Version 2.0]]"),
    ("Apache-2.0", "[[Apache License 2.0]]"),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("BSD-2-Clause", "[[BSD 2-Clause License]]"),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_THIRD_CLAUSE),
    ("BSD-3-Clause", "[[BSD 3-Clause License]]"),
    ("BSL-1.0", "[[Boost Software License, Version 1.0]]"),
    ("CC0-1.0", "[[CC0 1.0 Universal]]"),
    ("CC0-1.0", "[[creativecommons.org/publicdomain/zero/1.0]]"),
    ("EPL-1.0", "[[Eclipse Public License v1.0]]"),
    ("EPL-2.0", "[[Eclipse Public License 2.0]]"),
    ("EPL-2.0", "[[Eclipse Public License v. 2.0]]"),
    ("GFDL-1.3", "[[GNU Free Documentation License, Version 1.3]]"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, [[provided that the above]] copyright notice and this "
        'permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR '
        "DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF "
        "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
        "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS "
        "OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS "
        "ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
    ("LicenseRef-All-Rights-Reserved", "[[All rights reserved]]"),
    (
        "MIT",
        f"{_MIT_GRANT}, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY '
        "OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
        "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, "
        "WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
        "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    ("MIT", _MIT_GRANT),
    ("MIT", "[[under the MIT License]]"),
    (
        "MPL-1.1",
        "The contents of this file are subject to the [[Mozilla Public License Version 1.1]] (the "
        '"License"); you may not use this file except in compliance with the License. You may '
        "obtain a copy of the License at http://www.mozilla.org/MPL/",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the [[Mozilla Public License, v. 2.0]]. "
        "If a copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ),
    (
        "Unlicense",
        "This is [[free and unencumbered]] software released into the public domain.",
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely, subject to the "
        "following restrictions: 1. The origin of this software must not be misrepresented; you "
        "must not claim that you wrote the original software.",
    ),
)


def _generate_family_notices() -> Iterator[tuple[str, str]]:
    for spdx_id, (name, version, work_type) in _GNU_LICENSES.items():
        for template in (
            _GNU_HEADER + _GNU_WARRANTY,
            _GNU_HEADER,
            "[[{name}, version {version}]]",
        ):
            yield spdx_id, template.format(name=name, version=version, work=work_type)
        yield spdx_id, f"[[{name} v{version}]]"
    for version in ("1.0", "1.1", "2.0"):
        for version_prefix in ("", "v.", "Version"):
            yield f"MPL-{version}", f"[[Mozilla Public License {version_prefix} {version}]]"
    for code, name in _CC_LICENSES.items():
        yield f"LicenseRef-CC-{code}", (
            "[[CC BY License]]" if code == "BY" else f"[[CC {code}]]"
        )
        for version in _CC_VERSIONS:
            title = (
                name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
            )
            for prefix in (
                f"CC {code}",
                f"Creative Commons {title}",
                f"org/licenses/{code}",
            ):
                yield f"CC-{code}-{version}", f"[[{prefix} {version}]]"


def _add_spdx_tags(notices: list[tuple[str, str]]) -> tuple[tuple[str, str], ...]:
    standard_ids = sorted(
        {spdx_id for spdx_id, _ in notices if not spdx_id.startswith("LicenseRef-")}
    )
    return *notices, *(
        (spdx_id, f"[[SPDX-License-Identifier: {spdx_id}]]") for spdx_id in standard_ids
    )


COMMON_NOTICES = _add_spdx_tags([*_OTHER_NOTICES, *_generate_family_notices()])
