"""Jobs that combine operators to read from and write to the data lake."""
