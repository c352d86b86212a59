"""Functions of the library that SQL text can call by name.

``register`` adds them to a session: ``page_words(text)``, a table function with
the words of a text, ``dotted_quad(address)``, the text of a 32-bit address, and
``latest_value(value, at)``, an aggregate with the last value that is not null and
its time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from flowmill.functions.text import ALNUM_RUN

#: Expanded into the calling query, so its words never leave the JVM.
PAGE_WORDS = f"""
CREATE OR REPLACE TEMPORARY FUNCTION page_words(text STRING) RETURNS TABLE (word STRING)
RETURN SELECT lower(run) FROM explode(regexp_extract_all(text, r'{ALNUM_RUN}', 0)) AS runs(run)
"""

DOTTED_QUAD = """
CREATE OR REPLACE TEMPORARY FUNCTION dotted_quad(address INT) RETURNS STRING
RETURN concat_ws('.', transform(array(24, 16, 8, 0), bits -> CAST(shiftright(address, bits) & 255 AS STRING)))
"""


def _latest_value():
    def latest_value(value, at):
        import pyarrow.compute as pc

        known = pc.and_(pc.is_valid(value), pc.is_valid(at))
        value, at = value.filter(known), at.filter(known)
        if not len(at):
            return None
        place = pc.index(at, pc.max(at)).as_py()
        return {"value": value[place].as_py(), "at": at[place].as_py()}

    return latest_value


def register(spark: SparkSession) -> None:
    """Make the functions known to a session; a second call changes nothing."""
    import pyarrow as pa
    from pyspark.sql.functions import arrow_udf

    spark.sql(PAGE_WORDS)
    spark.sql(DOTTED_QUAD)
    latest = _latest_value()
    latest.__annotations__ = {"value": pa.Array, "at": pa.Array, "return": pa.Scalar}
    spark.udf.register("latest_value", arrow_udf(latest, "struct<value: double, at: timestamp>"))
