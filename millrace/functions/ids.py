"""Fixed-width string keys for integer ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.options import require_positive

_DIGEST_DIGITS = 64


def pad_id(id_col: Column, width: int) -> Column:
    """Zero-pad an id to ``width`` characters without truncating. A minus sign counts toward the width."""
    require_positive(width=width)
    id_str = id_col.cast("string")
    padding = F.repeat(F.lit("0"), width - F.length(id_str))
    padded_negative = F.concat(F.lit("-"), padding, F.substr(id_str, F.lit(2)))
    return F.when(id_col < 0, padded_negative).otherwise(F.concat(padding, id_str))


def hash_id(id_col: Column, width: int) -> Column:
    """Return the first ``width`` hex digits of the SHA-256 digest of the id's decimal string."""
    if not 0 < width <= _DIGEST_DIGITS:
        raise ValueError(f"a hashed id has 1 to {_DIGEST_DIGITS} digits, not {width}")
    return F.substring(F.sha2(id_col.cast("string"), 256), 1, width)
