"""Text normalization and match keys for listings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def trim_and_lower(text: Column | str) -> Column:
    """Trim spaces and convert to lowercase."""
    return F.lower(F.trim(text))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def normalize_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC with Spark's bundled ICU library. ASCII text skips the call."""
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    nfc = F.java_method(normalizer, F.lit("compose"), text, F.lit(False))
    return F.when(F.octet_length(text) > F.length(text), nfc).otherwise(text)


def extract_digits(text: Column | str) -> Column:
    """Keep only the digits 0-9, preserving leading zeros."""
    return F.regexp_replace(text, "[^0-9]+", "")


def phone_key(phone: Column | str) -> Column:
    """Return a phone number's digits, or null if too short or a placeholder such as 0000000."""
    digits = extract_digits(phone)
    has_varied_digits = F.btrim(digits, F.substring(digits, 1, 1)) != ""
    return F.when((F.length(digits) >= MIN_PHONE_DIGITS) & has_varied_digits, digits)


def match_key(*cols: Column | str) -> Column:
    """Build a composite key that ignores case and extra spaces; null if any part is blank."""
    parts = [
        null_if_empty(trim_and_lower(F.regexp_replace(col, " +", " "))) for col in cols
    ]
    # No part contains consecutive spaces, so a two-space delimiter cannot cause key collisions.
    return F.concat(*[F.concat(part, F.lit("  ")) for part in parts])


def extract_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host without "www."; null if it has no dot or contains a space."""
    host = F.regexp_extract(
        trim_and_lower(url), r"\A(?:https?://)?(?:www\.)?([^/?#:]*)", 1
    )
    return F.when(host.contains(".") & ~host.contains(" "), host)


def folder_key(text: Column) -> Column:
    """Build a short, portable directory name: a readable slug plus a hash to avoid collisions."""
    slug = F.btrim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", "-"), F.lit("-"))
    key = F.concat(
        F.left(slug, F.lit(40)), F.lit("-"), F.left(F.sha2(text, 256), F.lit(20))
    )
    return F.coalesce(key, F.lit("none"))


def jaccard_similarity(a: Column | str, b: Column | str) -> Column:
    """Compute the Jaccard similarity of two sets; null if either is null or both are empty."""
    intersection_size = F.array_size(F.array_intersect(a, b))
    return F.try_divide(
        intersection_size, F.array_size(a) + F.array_size(b) - intersection_size
    )


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def trigram_similarity(a: Column, b: Column) -> Column:
    """Compute the :func:`jaccard_similarity` of two texts' :func:`trigrams`."""
    return jaccard_similarity(trigrams(a), trigrams(b))
