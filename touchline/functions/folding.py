"""Vectorised Arrow UDFs for Unicode normalisation, which Spark has no built-in for."""

import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lower, regexp_replace
from pyspark.sql.types import StringType

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _strip_non_ascii(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(
        pc.utf8_normalize(texts, "NFKD"), r"[^\x00-\x7F]+", ""
    )


def _normalize_nfkc(texts: pa.Array) -> pa.Array:
    return pa.array(texts.to_pandas().str.normalize("NFKC"), pa.string())


def fold_ascii(text: Column) -> Column:
    """Decompose (NFKD) and drop non-ASCII characters: "Peñón" becomes "Penon", "Ørn" becomes "rn"."""
    return arrow_udf(_strip_non_ascii, StringType())(text)


def normalize_unicode(text: Column) -> Column:
    """Normalise text to NFKC so that composed and decomposed forms compare equal."""
    return arrow_udf(_normalize_nfkc, StringType())(text)


def to_name_key(name: Column) -> Column:
    """Build a matching key from the lowercased letters and digits of the ASCII-folded name."""
    return lower(regexp_replace(fold_ascii(name), "[^A-Za-z0-9]+", ""))
