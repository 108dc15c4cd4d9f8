"""DuckDB SQL fragments shared by the reference queries used in tests.

Every ``check_sql`` module reimplements its queries in plain SQL over a dataset's tables. They do
not import the Spark expressions, so a bug goes undetected only if both implementations have it.
"""


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Divide scale-2 decimals using integer arithmetic, rounding half away from zero."""
    dividend, divisor = (
        f"CAST(({expr}) * 100 AS HUGEINT)" for expr in (numerator, denominator)
    )
    hundredths = (
        f"(200 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    )
    return f"CAST(sign({dividend}) * sign({divisor}) * ({hundredths}) AS DOUBLE) / 100"


def total(amount: str) -> str:
    """Sum decimal amounts and cast the result to double."""
    return f"CAST(sum({amount}) AS DOUBLE)"


def mean(amount: str) -> str:
    """Average the non-null amounts by dividing their exact sum by their count."""
    return f"{total(amount)} / nullif(count({amount}), 0)"


def money_sql(amount: str) -> str:
    """Round a raw amount half to even and cast it to the stored type, ``DECIMAL(10, 2)``."""
    return f"CAST(round_even({amount} * 100, 0) / 100 AS DECIMAL(10, 2))"


def validated_records_sql(records: str) -> str:
    """Select records with ``minutes`` and either a rejection ``reason`` or a valid ``fare``."""
    return f"""(
    SELECT *, {money_sql("CASE WHEN reason IS NULL THEN fare_amount END")} AS fare
    FROM (
        SELECT *,
               epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime) AS microseconds,
               round_even(microseconds / 6e7, 0) AS minutes,
               CASE WHEN lpep_pickup_datetime IS NULL THEN 'no_pickup'
                    WHEN year(lpep_pickup_datetime) * 100 + month(lpep_pickup_datetime)
                         <> source_month THEN 'wrong_month'
                    WHEN trip_distance IS NULL OR isnan(trip_distance)
                         OR trip_distance <= 0 OR trip_distance >= 99999999 THEN 'bad_distance'
                    WHEN fare_amount IS NULL OR isnan(fare_amount)
                         OR fare_amount <= 0 OR fare_amount >= 99999999 THEN 'bad_fare'
                    WHEN minutes IS NULL OR minutes < 1 THEN 'too_short'
                    WHEN minutes > 1439 THEN 'too_long' END AS reason
        FROM {records}))"""


def valid_records_sql(records: str) -> str:
    """Select the records from :func:`validated_records_sql` that pass every validation rule."""
    return f"(SELECT * FROM {validated_records_sql(records)} WHERE reason IS NULL)"


def day_part_sql(time_key: str) -> str:
    """Map a time key to Morning, Afternoon, Evening or Night."""
    return f"""CASE WHEN {time_key} // 100 BETWEEN 5 AND 11 THEN 'Morning'
                    WHEN {time_key} // 100 BETWEEN 12 AND 16 THEN 'Afternoon'
                    WHEN {time_key} // 100 BETWEEN 17 AND 20 THEN 'Evening'
                    ELSE 'Night' END"""


def is_valid_time_key_sql(time_key: str) -> str:
    """Check whether a time key is one of the 96 quarter-hour slots."""
    return f"({time_key} BETWEEN 0 AND 2345 AND {time_key} % 100 IN (0, 15, 30, 45))"


SEASON = "['Winter', 'Spring', 'Summer', 'Fall'][month(full_date) % 12 // 3 + 1]"

CALENDAR = """(
    SELECT CAST(day AS DATE) AS full_date, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key
    FROM generate_series(DATE '2018-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(day))"""

DATED_TRIPS = (
    f"warehouse_trips JOIN {CALENDAR} AS calendar ON date_key = pickup_date_key"
)

DISTINCT_TRIPS = "(SELECT DISTINCT * FROM warehouse_trips)"

STORED_MONTHS = """(
    SELECT pickup_date_key // 100 AS month_key, count(*) AS stored_rows,
           count(DISTINCT trip_id) AS stored_trips, sum(fare_amount) AS stored_fare
    FROM warehouse_trips GROUP BY ALL)"""


def landed_month_totals_sql(records: str) -> str:
    """Aggregate the raw row count, valid row count and valid fare total by source month."""
    return f"""(
    SELECT source_month AS month_key, count(*) AS raw_rows, count(fare) AS valid_rows,
           coalesce(sum(fare), 0) AS valid_fare
    FROM {validated_records_sql(records)} GROUP BY ALL)"""
