"""Column functions on small rows built here, odd values included."""

import pytest
from pyspark.sql import functions as F

from landfall.functions.id_lists import valid_ids
from landfall.functions.messages import decoded_columns, encode_action
from landfall.functions.numbers import coerce_int
from landfall.functions.text_fields import field_count, log_text_columns
from landfall.functions.times import event_time, parse_epoch_millis, partition_dt, partition_hr
from landfall.schemas import LOG_FIELDS
from landfall.operators.decode import landed_rows


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_epoch_millis(spark):
    cases = {
        "2024-05-01": 1714521600000,
        "2024-05-01 08:00:00+08:00": 1714521600000,
        "2024-05-01T00:00:07.179575": 1714521607179,
        "2024/05/01 00:00:01": 1714521601000,
        "2024-05-01 00:00": 1714521600000,
        "2024-05-01T00:00:00Z": 1714521600000,
        "2024-05-01 01:00:00-01:00": 1714528800000,
        "2024-02-30 10:00:00": None,
        "2024-13-01": None,
        "12:00:00": None,
        "not-a-time": None,
        "NaT": None,
        "2024-05-01 10:00:60": None,
        "2024-05/01": None,
        None: None,
    }
    got = one_col(spark, list(cases), parse_epoch_millis)
    assert dict(zip(cases, got)) == cases


def test_coerce_int(spark):
    cases = {
        " 7 ": 7,
        "7.9": 7,
        "-7.2": -7,
        "1e3": 1000,
        "7.0": 7,
        "-0.5": 0,
        "+12": 12,
        "abc": -1,
        "7d": -1,
        "inf": -1,
        "3000000000": -1,
        "2147483647": 2147483647,
        "": -1,
        None: -1,
    }
    got = one_col(spark, list(cases), coerce_int)
    assert dict(zip(cases, got)) == cases


def test_log_fields_quotes_short_and_long_rows(spark):
    # Log lines made up for the test, deliberately malformed.
    lines = [
        "a\t1\ts\t2\t2024-05-01\t\"kw\twith tab\"\t3\t4\tNA\tnull\t\tN/A\t5",
        "a\t1\ts",
        "\t".join(str(i) for i in range(15)),
        'x\t1\t"say ""hi"""\t2\tt\tk\t1\t1\t1\t1\t1\t1\t1',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = df.select(field_count(F.col("line")).alias("n"), *log_text_columns(F.col("line"))).collect()
    assert [r["n"] for r in rows] == [13, 3, 15, 13]
    assert rows[0]["search_keyword"] == "kw\twith tab"
    assert rows[0]["order_category_ids"] is None and rows[0]["order_product_ids"] is None
    assert rows[0]["pay_category_ids"] is None and rows[0]["pay_product_ids"] is None
    assert rows[1]["page_id"] is None and rows[1]["city_id"] is None
    assert rows[2]["city_id"] == "12"
    assert rows[3]["session_id"] == 'say "hi"'


def test_decode_converts_numbers_and_ignores_unknown_keys(spark):
    # Messages made up for the test.
    values = [
        '{"user_id": "1000123", "page_id": 42.7, "action_time": "1714521607179", "client_ver": "x",'
        ' "session_id": "s", "search_keyword": "\\u4e62x", "city_id": -1}',
        '{"date": null, "user_id": 5}',
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(*decoded_columns(F.col("v").cast("binary"))).collect()
    assert rows[0]["user_id"] == 1000123 and rows[0]["page_id"] == 42
    assert rows[0]["action_time"] == 1714521607179 and rows[0]["city_id"] == -1
    assert rows[0]["search_keyword"] == "乢x" and rows[0]["click_product_id"] is None
    assert rows[1]["date"] is None and rows[1]["user_id"] == 5


@pytest.mark.parametrize("bad", ['{"user_id": "abc"}', "{bad", "[1, 2]"])
def test_decode_fails_on_malformed(spark, bad):
    df = spark.createDataFrame([(bad,)], "v string")
    with pytest.raises(Exception):
        df.select(*decoded_columns(F.col("v").cast("binary"))).collect()


def test_landing_fails_on_a_bad_date_although_the_column_does_not_land(spark):
    # values made up for the test
    df = spark.createDataFrame([('{"date": "junk", "action_time": 1714521607179}',)], "v string")
    with pytest.raises(Exception):
        landed_rows(df.select(F.col("v").cast("binary").alias("msg_value"))).collect()
    good = df.select(F.lit('{"date": "-9223372036855", "action_time": 1714521607179}').cast("binary").alias("msg_value"))
    assert landed_rows(good).first()["action_time_ms"] == 1714521607179


def test_event_time_and_partitions(spark):
    values = [1714607999999, 1714608000000, -1, -9223372036855, None]
    df = spark.createDataFrame([(v,) for v in values], "ms bigint")
    rows = df.select(
        partition_dt(F.col("ms")).alias("dt"),
        partition_hr(F.col("ms")).alias("hr"),
        F.unix_seconds(event_time(F.col("ms"))).alias("s"),
    ).collect()
    assert [(r.dt, r.hr) for r in rows] == [
        ("2024-05-01", "23"),
        ("2024-05-02", "00"),
        ("1970-01-01", "00"),
        ("1677-09-21", "00"),
        (None, None),
    ]
    assert rows[2].s == 0 and rows[3].s == -9223372036
    sh = spark.createDataFrame([(1714579200000,)], "ms bigint").select(
        partition_dt(F.col("ms"), "Asia/Shanghai"), partition_hr(F.col("ms"), "Asia/Shanghai")
    ).first()
    assert tuple(sh) == ("2024-05-02", "00")


def test_encode_keeps_nulls_and_round_trips(spark):
    row = {n: None for n in LOG_FIELDS}
    row.update(date=1714521600000, user_id=-1, session_id="sé", search_keyword='q "x"', city_id=7)
    schema = "date bigint, user_id int, session_id string, page_id int, action_time bigint, search_keyword string, " \
        "click_category_id int, click_product_id int, order_category_ids string, order_product_ids string, " \
        "pay_category_ids string, pay_product_ids string, city_id int"
    df = spark.createDataFrame([tuple(row[n] for n in LOG_FIELDS)], schema)
    encoded = df.select(encode_action().alias("value"))
    text = encoded.first().value
    assert '"page_id":null' in text and '"order_category_ids":null' in text
    back = encoded.select(*decoded_columns(F.col("value").cast("binary"))).first().asDict()
    assert back == row


def test_partitions_ignore_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1714607999999,), (1714608000000,)], "ms bigint")
        got = [tuple(r) for r in df.select(partition_dt(F.col("ms")), partition_hr(F.col("ms"))).collect()]
        sh = df.select(partition_dt(F.col("ms"), "Asia/Shanghai"), partition_hr(F.col("ms"), "Asia/Shanghai"))
        got_sh = [tuple(r) for r in sh.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [("2024-05-01", "23"), ("2024-05-02", "00")]
    assert got_sh == [("2024-05-02", "07"), ("2024-05-02", "08")]


@pytest.mark.parametrize("size", [1_000, 100_000])
def test_long_quoted_field_counts_once(spark, size):
    line = "a\t\"" + "x\t" * size + "\"\tb"
    assert spark.createDataFrame([(line,)], "line string").select(field_count(F.col("line"))).first()[0] == 3


def test_id_items_lose_any_white_space(spark):
    row = spark.createDataFrame([("1,\t2 ,\n3",)], "ids string").select(valid_ids(F.col("ids"))).first()
    assert row[0] == [1, 2, 3]


def test_whole_numbers_written_with_a_fraction_count_as_converted(spark):
    from landfall.operators.decode import validate_messages

    # Made-up messages.
    values = [b'{"user_id": 5.0, "page_id": 3}', b'{"user_id": 5, "search_keyword": "a.b"}', b'{"user_id": "5", "city_id": 1.5}']
    rows = [(0, i, v) for i, v in enumerate(values)]
    report = validate_messages(spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, msg_value binary"))
    got = {r.msg_offset: (r.converted_keys, r.malformed) for r in report.collect()}
    assert got == {0: (["user_id"], False), 1: ([], False), 2: (["city_id", "user_id"], False)}


# Message values made up for the test, and whether each is one JSON object whose values convert.
ODD_VALUES = {
    '{"user_id": 5}': True,
    ' {"user_id": 5} \n': True,
    '{"user_id": 5, "user_id": 6}': True,
    '{"user_id": "\\t5"}': True,
    '{"user_id": null, "other": [1, {"a": "}"}]}': True,
    '{"search_keyword": "\\",\\"check\\":\\"} NaN"}': True,
    "{}": True,
    '{"user_id": 5} trailing': False,
    '{"user_id": 5}{"user_id": 6}': False,
    '{"user_id": 5},{"user_id": 6}': False,
    '{"user_id": 5}}': False,
    '{"user_id": 5},"check":"x"}': False,
    '[{"user_id": 5}]': False,
    "{'user_id': 5}": False,
    '{"user_id": 5': False,
    '{"user_id": NaN}': False,
    '{"user_id": "7d"}': False,
    '{"user_id": 3000000000}': False,
    '{"action_time": "yesterday"}': False,
    "null": False,
    "5": False,
    '"text"': False,
    " ": False,
}


def test_decoding_validation_and_quarantine_agree(spark):
    from landfall.operators import decode

    values = [(i, v.encode()) for i, v in enumerate(ODD_VALUES)] + [(98, b'{"session_id": "\xff"}'), (99, b""), (100, None)]
    good = {i for i, fine in enumerate(ODD_VALUES.values()) if fine} | {99, 100}
    topic = spark.createDataFrame([(0, i, v) for i, v in values], "msg_partition int, msg_offset bigint, msg_value binary")
    offsets = lambda df: {r["msg_offset"] for r in df.collect()}
    assert offsets(decode.well_formed(topic)) == good
    assert offsets(decode.malformed(topic)) == {i for i, _ in values} - good
    assert offsets(decode.validate_messages(topic).filter("NOT malformed")) == good
    assert offsets(decode.decode_actions(decode.well_formed(topic))) == good - {99, 100}
    for bad in decode.malformed(topic).collect():
        with pytest.raises(Exception, match="not one JSON object|does not convert"):
            decode.decode_actions(topic.filter(F.col("msg_offset") == bad["msg_offset"])).collect()
