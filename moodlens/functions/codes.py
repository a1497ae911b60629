"""Derived columns: region and gender codes, post day, verdict and pie-chart split.

All are built-in expressions (kept inside whole-stage code generation). ``register_sql``
exposes the two code functions to SQL as temporary SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

POSITIVE = "正面"
NEGATIVE = "负面"

# Region codes of the map: province-level names and their numeric codes; 海外 (overseas)
# is 99 and 其他 (other) is 100. Any other location text also maps to 100.
REGION_CODES = {
    "北京": 11, "天津": 12, "河北": 13, "山西": 14, "内蒙古": 15, "辽宁": 21, "吉林": 22,
    "黑龙江": 23, "上海": 31, "江苏": 32, "浙江": 33, "安徽": 34, "福建": 35, "江西": 36,
    "山东": 37, "河南": 41, "湖北": 42, "湖南": 43, "广东": 44, "广西": 45, "海南": 46,
    "重庆": 50, "四川": 51, "贵州": 52, "云南": 53, "西藏": 54, "陕西": 61, "甘肃": 62,
    "青海": 63, "宁夏": 64, "新疆": 65, "台湾": 71, "香港": 81, "澳门": 82, "海外": 99,
    "其他": 100,
}
OTHER_REGION = 100
# Every code column of the wide location table, in code order.
REGION_CODE_LIST = sorted(set(REGION_CODES.values()))
# The named regions drawn on the map (codes 11 to 82).
MAP_REGIONS = [(name, code) for name, code in REGION_CODES.items() if code < 99]


def region_code(location: Column) -> Column:
    """Exact, case-sensitive match of the whole location; anything else (null too) is 100."""
    expr = F.when(F.lit(False), F.lit(None))
    for name, code in REGION_CODES.items():
        expr = expr.when(location == F.lit(name), F.lit(code))
    return expr.otherwise(F.lit(OTHER_REGION)).cast("int")


def gender_code(gender: Column) -> Column:
    """'m' is 0 and 'f' is 1, ignoring case; anything else, null included, is -1."""
    g = F.lower(gender)
    return F.when(g == "m", 0).when(g == "f", 1).otherwise(-1).cast("int")


def comment_key(message_id: Column, uid: Column) -> Column:
    """The old store's comment key: message id and uid glued without a separator."""
    return F.concat(message_id, uid)


# A free-form creation time that names a calendar day: yyyy-MM-dd or yyyy/MM/dd, alone or
# followed by one space and HH:mm or HH:mm:ss.
_DAY_DASH = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"
_DAY_SLASH = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"


def post_day(create_time: Column) -> Column:
    """The calendar day of a creation time text, or null when it names no valid day."""
    shaped = create_time.rlike(_DAY_DASH) | create_time.rlike(_DAY_SLASH)
    text = F.translate(create_time, "/", "-")
    n = F.length(text)
    ts = (F.when(n == 10, F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
          .when(n == 16, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm")))
          .when(n == 19, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))))
    return F.when(shaped, F.to_date(ts))


def post_verdict(positive: Column, post_label: Column) -> Column:
    """正面 when the comment share is above 0.6 or the post's own label is 正面."""
    return (F.when((positive > F.lit(0.6)) | (post_label == F.lit(POSITIVE)), F.lit(POSITIVE))
            .otherwise(F.lit(NEGATIVE)))


def sentiment_split(positive: Column) -> tuple[Column, Column]:
    """(positive part rounded half-up to 4 places, 1 minus it), both DECIMAL(5,4)."""
    pos = F.round(positive, 4).cast("decimal(5,4)")
    neg = (F.lit(1).cast("decimal(5,4)") - pos).cast("decimal(5,4)")
    return pos, neg


def _region_sql() -> str:
    cases = " ".join(f"WHEN '{name}' THEN {code}" for name, code in REGION_CODES.items())
    return f"CASE loc {cases} ELSE {OTHER_REGION} END"


def register_sql(spark: SparkSession, views: dict | None = None) -> None:
    """Expose tables as temporary views and the code functions as SQL functions.

    ``region_code(location)`` and ``gender_code(gender)`` become usable in ``spark.sql``.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION region_code(loc STRING) RETURNS INT RETURN "
        + _region_sql())
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION gender_code(g STRING) RETURNS INT RETURN "
        "CASE lower(g) WHEN 'm' THEN 0 WHEN 'f' THEN 1 ELSE -1 END")
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
