"""The account password digest.

Stored passwords are the 16 bytes of the MD5 of the secret's UTF-8 text, each
byte written as a signed decimal (-128..127), joined without a separator.
'abc' gives '-112180-10460-4679-80-42-1066312540-31127114'.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinecat.functions.text import as_column

# The 32 hex digits of the digest are read as three integers that fit in a
# long: digits 1-14 (7 bytes), 15-28 (7 bytes) and 29-32 (2 bytes).
HEX_GROUPS = [(1, 7), (15, 7), (29, 2)]


def signed_md5(col) -> Column:
    """Digest a string column; NULL stays NULL.

    Each byte is a shift and mask of one of three parsed integers, made signed
    by ((b + 128) & 255) - 128: small generated code, no per-byte parsing.
    """
    hex_digest = F.md5(F.encode(as_column(col), "UTF-8"))
    parts = []
    for start, nbytes in HEX_GROUPS:
        value = F.conv(F.substring(hex_digest, start, 2 * nbytes), 16, 10).cast("long")
        for j in range(nbytes):
            byte = F.shiftright(value, 8 * (nbytes - 1 - j))
            parts.append(((byte + 128).bitwiseAND(255) - 128).cast("string"))
    return F.concat(*parts)
