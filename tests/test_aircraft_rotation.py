"""Delay carried between an aircraft's legs, on made-up flights with numbers worked out by hand."""

from __future__ import annotations

from aerolake.plans.reports import tail_rotation_delay
from aerolake.schemas import BRONZE_COLUMNS


def test_repeated_lines_and_cancelled_legs_are_no_links(spark, tmp_path):
    def flight(number, dep, arr_delay, dep_delay, cancelled="0.00", file="a.csv", tail="N1"):
        values = {
            "FlightDate": "2021-03-01", "Reporting_Airline": "AA", "IATA_CODE_Reporting_Airline": "AA", "Origin": "AAA",
            "Dest": "BBB", "Flight_Number_Reporting_Airline": number, "CRSDepTime": dep, "ArrDelayMinutes": arr_delay,
            "DepDelayMinutes": dep_delay, "Cancelled": cancelled, "Tail_Number": tail, "source_file": file, "year": 2021, "month": 3,
        }
        return tuple(values.get(c) for c in BRONZE_COLUMNS)

    rows = [
        flight("1", "0800", "20.00", "10.00"),
        flight("1", "0800", "20.00", "10.00"),  # the same line again
        flight("2", "1000", None, None, cancelled="1.00"),
        flight("3", "1200", "5.00", "30.00"),  # follows flight 1, which was late
        flight("4", "1400", "90.00", "50.00"),
        flight("4", "1400", "0.00", "4.00", file="b.csv"),  # a later report of flight 4, which followed in time
        flight("5", "1600", "0.00", "6.00"),
        flight("6", "1700", "0.00", "6.00", tail=None),
    ]
    schema = ", ".join(f"`{c}` {'int' if c in ('year', 'month') else 'string'}" for c in BRONZE_COLUMNS)
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "ontime_raw.parquet"))
    (row,) = tail_rotation_delay(spark, str(tmp_path)).collect()
    assert (row["legs"], row["linked_legs"], row["after_late_legs"]) == (6, 3, 1)
    assert (row["avg_dep_delay_after_late"], row["avg_dep_delay_after_on_time"]) == (30.0, 5.0)
