"""Source-file lineage: which delivery file a record came from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decoded_file_name(col: Column | None = None) -> Column:
    """Base name of the scanned file, percent-decoding undone.

    ``_metadata.file_name`` is percent-encoded (a space reads ``%20``).  A
    literal ``+`` is protected before decoding so it is not taken for a space.
    """
    raw = col if col is not None else F.col("_metadata.file_name")
    return F.url_decode(F.regexp_replace(raw, r"\+", "%2B"))
