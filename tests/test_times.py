"""Times that no date or timestamp holds become null."""

from __future__ import annotations

import datetime

from failsight.functions.addresses import is_ipv4
from failsight.functions.times import epoch_date, epoch_hour, instant, window_start


def test_times_out_of_range(spark):
    rows = spark.createDataFrame([(1.7e9,), (1.7e12,), (1.7e15,), (1e20,), (-1e300,), (None,)], "t double")
    found = rows.select(epoch_date("t").alias("day"), epoch_hour("t").alias("hour"), instant("t").alias("at"),
                        window_start("t").alias("w")).collect()
    assert found[0].day == datetime.date(2023, 11, 14) and found[0].w == 1_699_999_980 and found[0].at and found[0].hour
    assert all(r.day is None and r.hour is None and r.at is None for r in found[1:])
    assert found[3].w is None and found[4].w is None


def test_address_with_line_break_is_not_ipv4(spark):
    rows = spark.createDataFrame([("10.0.0.1",), ("10.0.0.1\n",)], "ip string").select(is_ipv4("ip").alias("ok")).collect()
    assert [r.ok for r in rows] == [True, False]
