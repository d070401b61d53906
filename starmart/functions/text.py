"""Normalisation of names and URLs, so that spelling variants compare equal."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    trim,
    when,
)

from starmart.functions.columns import as_column


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and trim leading and trailing spaces."""
    return lower(trim(as_column(name)))


def fold_case_and_accents(name: Column | str) -> Column:
    """Lowercase a name and strip its accents and trailing spaces.

    Spark has no Unicode normalisation, so that step runs in an Arrow UDF. Apply this to distinct
    names, not to every report.
    """

    @arrow_udf("string")
    def normalize_nfd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, form="NFD")

    return lower(rtrim(regexp_replace(normalize_nfd(as_column(name)), r"\p{M}", "")))


def url_host(url: Column | str) -> Column:
    """Extract the lowercased text between ``://`` and the next ``/`` or ``?``.

    Returns null if the URL does not contain ``://``.
    """
    url = as_column(url)
    return when(url.contains("://"), lower(regexp_extract(url, r"://([^/?]*)", 1)))
