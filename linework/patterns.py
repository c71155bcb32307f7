"""Regular expressions shared by the record and word operators (Java regex syntax).

The values below define which inputs are accepted; reports stay comparable across runs
and versions only while they stay exactly as written.
"""

# Item-ID-like token searched anywhere in a line: three word characters, then six digits.
# In Java regex \w and \d are ASCII-only, so non-ASCII letters never match.
ID_TOKEN = r"\w{3}\d{6}"

# A word: a run of ASCII letters, optionally followed by an apostrophe and one lower-case letter.
WORD = r"[a-zA-Z]+('[a-z])?"

# A blank line: empty, or only Unicode White_Space characters.
BLANK = r"\A\p{IsWhite_Space}*\z"

# A whole-field signed decimal integer: optional sign, ASCII digits, nothing else.
INTEGER = r"\A[+-]?[0-9]+\z"

# A zoneless ISO timestamp: yyyy-MM-ddTH:mm:ss or yyyy-MM-ddTHH:mm:ss, optional fraction after '.' or ','.
TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{1,2}:[0-9]{2}:[0-9]{2}([.,][0-9]+)?\z"

# One CSV field: a quoted field (inner quotes doubled) or a run free of quotes and commas.
# Possessive quantifiers keep matching linear on very long fields.
CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# A well-formed CSV line: one or more fields separated by commas.
CSV_LINE = r"\A" + CSV_FIELD + r"(?:," + CSV_FIELD + r")*+\z"
