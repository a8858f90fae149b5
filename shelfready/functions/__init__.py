"""Column builders for text, ISBNs, dates, MARC records and the member-copy rules."""
