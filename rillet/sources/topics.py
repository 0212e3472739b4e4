"""Message-topic payloads: JSON events and change-data-capture envelopes.

Messages arrive as strings (a broker value cast to string, or a stored
topic).  They are decoded with ``from_json`` against a declared schema; a
corrupt-record column marks text that is not a JSON object, so bad messages
can be set aside instead of silently becoming rows of nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt"

# JSON user events: {"userID": str, "eventTime": "yyyy-MM-dd HH:mm:ss",
# "eventType": str, "productID": int or integer string}
EVENT_SCHEMA = T.StructType([
    T.StructField("userID", T.StringType()),
    T.StructField("eventTime", T.StringType()),
    T.StructField("eventType", T.StringType()),
    # read as text so "42" and 42 both arrive, and bad values can be detected
    T.StructField("productID", T.StringType()),
    T.StructField(CORRUPT, T.StringType()),
])
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def with_json(df: DataFrame, text: str, schema: T.StructType, name: str = "_json") -> DataFrame:
    """Add ``name``, the one JSON object that column ``text`` consists of, or null.

    The text is read as the content of an array: a second object or single quotes then
    make it invalid or longer than one.  Text with a closing bracket could end that array
    early, so it must also be valid as the value of a field.  A message is decoded once;
    the one-element ``explode`` keeps the optimizer from repeating that for every use."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
               "allowSingleQuotes": "false"}
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), options)
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"v string, {CORRUPT} string", options)
    whole = F.when(F.col(text).contains("]"), field[CORRUPT].isNull()).otherwise(True)
    read = df.select("*", F.explode(F.array(F.struct(items.alias("items"), whole.alias("whole"))))
                     .alias("_read"))
    item = F.col("_read.items")[0]
    good = F.col("_read.whole") & (F.size("_read.items") == 1) & item[CORRUPT].isNull()
    return read.withColumn(name, F.when(good, item)).drop("_read")


def _event_columns(df: DataFrame, value_col: str) -> DataFrame:
    pid = F.col("_json.productID")
    return with_json(df, value_col, EVENT_SCHEMA).select(
        *df.columns,
        F.col("_json").isNotNull().alias("_parses"),
        (pid.isNull() | (pid.rlike(INTEGER_TEXT) & pid.try_cast("int").isNotNull())).alias("_product_ok"),
        pid.isNotNull().alias("_has_product"),
        F.col("_json.userID").alias("user_id"),
        F.col("_json.eventTime").alias("event_time_text"),
        F.try_to_timestamp("_json.eventTime", F.lit(EVENT_TIME_FORMAT)).alias("event_time"),
        F.col("_json.eventType").alias("event_type"),
        pid.try_cast("int").alias("_product_id"),
    )


EVENT_COLUMNS = ["user_id", "event_time_text", "event_time", "event_type", "product_id"]


def parse_json_events(df: DataFrame, value_col: str, keep: list[str],
                      product_required: bool = False,
                      counted: Observation | None = None) -> DataFrame:
    """Typed events from JSON message text.

    A message is kept when it is a JSON object and its ``productID`` is absent,
    null, an integer or a string holding an integer (optional sign, digits
    only).  A missing product id becomes 0, or, with ``product_required``,
    drops the message.  ``eventTime`` is read in UTC; a value not in
    ``yyyy-MM-dd HH:mm:ss`` form gives a null ``event_time``.  ``keep`` lists
    message columns (partition, offset, ...) copied to the output.  ``counted``
    receives the number of dropped messages as ``bad`` from the same pass.
    """
    e = _event_columns(df, value_col)
    good = F.col("_parses") & F.col("_product_ok")
    if product_required:
        good = good & F.col("_has_product")
    if counted is not None:
        e = e.observe(counted, F.count_if(~good).alias("bad"))
    return e.where(good).select(
        *keep, "user_id", "event_time_text", "event_time", "event_type",
        F.coalesce(F.col("_product_id"), F.lit(0)).alias("product_id"))


def rejected_json_events(df: DataFrame, value_col: str, keep: list[str],
                         product_required: bool = False) -> DataFrame:
    """The messages ``parse_json_events`` drops, with a reason, for quarantine."""
    e = _event_columns(df, value_col)
    reason = (F.when(~F.col("_parses"), F.lit("not a JSON object"))
              .when(~F.col("_product_ok"), F.lit("productID is not an integer")))
    if product_required:
        reason = reason.when(~F.col("_has_product"), F.lit("productID is missing"))
    return (e.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(*keep, F.col(value_col), "reason"))


# Change-data-capture envelope of a currency_rates(currency, conversion_rate,
# update_time) table.
RATE_IMAGE = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("conversion_rate", T.DecimalType(32, 2)),
    T.StructField("update_time", T.LongType()),
])
CDC_SCHEMA = T.StructType([
    T.StructField("before", RATE_IMAGE),
    T.StructField("after", RATE_IMAGE),
    T.StructField("op", T.StringType()),
    T.StructField("source", T.StructType([T.StructField("ts_ms", T.LongType())])),
    T.StructField("ts_ms", T.LongType()),
    T.StructField(CORRUPT, T.StringType()),
])


def read_cdc(df: DataFrame, value_col: str, image: T.StructType, keep: list[str],
             counted: Observation | None = None) -> DataFrame:
    """Row changes from change-data-capture JSON envelopes.

    ``r``/``c`` give ``+I`` from ``after``; ``u`` gives ``-U`` from ``before``
    then ``+U`` from ``after``; ``d`` gives ``-D`` from ``before``.  Messages
    that do not parse, carry another op, or lack the image they need give no
    rows.  Output: ``keep`` columns, ``change_seq`` (1, or 2 for ``+U``),
    ``change_kind``, the image's fields and ``source_time``.  ``counted`` receives the
    number of messages that are not JSON objects as ``bad`` from the same pass.
    """
    schema = T.StructType([
        T.StructField("before", image), T.StructField("after", image),
        T.StructField("op", T.StringType()),
        T.StructField("source", T.StructType([T.StructField("ts_ms", T.LongType())])),
        T.StructField(CORRUPT, T.StringType()),
    ])
    env = with_json(df, value_col, schema, "_e").select(*keep, "_e")
    if counted is not None:
        env = env.observe(counted, F.count_if(F.col("_e").isNull()).alias("bad"))
    env = env.where("_e is not null")
    op = F.col("_e.op")

    def change(seq: int, kind: str, img: str) -> Column:
        return F.struct(F.lit(seq).alias("change_seq"), F.lit(kind).alias("change_kind"),
                        F.col(f"_e.{img}").alias("img"))

    changes = (F.when(op.isin("r", "c"), F.array(change(1, "+I", "after")))
               .when(op == "u", F.array(change(1, "-U", "before"), change(2, "+U", "after")))
               .when(op == "d", F.array(change(1, "-D", "before"))))
    # an update lacking either image is unusable as a whole
    complete = F.when(op == "u", F.col("_e.before").isNotNull() & F.col("_e.after").isNotNull()) \
        .otherwise(F.lit(True))
    rows = (env.where(complete)
            .select(*keep, F.timestamp_millis(F.col("_e.source.ts_ms")).alias("source_time"),
                    F.explode(changes).alias("_c"))
            .where(F.col("_c.img").isNotNull()))
    return rows.select(*keep, "_c.change_seq", "_c.change_kind",
                       *[F.col("_c.img")[f.name].alias(f.name) for f in image.fields],
                       "source_time")


def rejected_cdc(df: DataFrame, value_col: str, keep: list[str]) -> DataFrame:
    """Messages of a change feed that are not JSON objects, for counting and quarantine."""
    return with_json(df, value_col, CDC_SCHEMA).where("_json is null").select(*keep, value_col)
