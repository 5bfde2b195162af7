"""Data-quality checks on the raw table and the mart, and the serving gate.

All raw-table figures (newest ingest, out-of-range rows, repeated keys) are sums over one small row
per place and day. Functions that take a raw table also take such a table in its place, so plans
with several checks store the place-days and never the raw table.
Checks are reported table-wide, as the single-place deployment does, or per place, which is
the form that stays meaningful with many places: a place whose data stopped arriving fails on
its own. Per-place checks start from the places table, so a silent place fails rather than
vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybrief import weather
from daybrief.functions.clock import (
    MICROS_PER_HOUR,
    hours_between,
    local_date,
    micros_between,
    whole_seconds_between,
)
from daybrief.operators import rollup

LIMIT_MICROS = weather.FRESHNESS_LIMIT_HOURS * MICROS_PER_HOUR
WARN_MICROS = weather.FRESHNESS_WARN_HOURS * MICROS_PER_HOUR
FIRST_PARTIAL_DAYS = 3


def status(passed: Column, blocking: Column) -> Column:
    """PASS if passed, else FAIL if blocking, else WARN."""
    return F.when(passed, "PASS").when(blocking, "FAIL").otherwise("WARN")


def range_violation() -> Column:
    """A raw row breaks the value ranges: temperature null, NaN or outside [-60, 60]; rain outside
    [0, 100]; or wind below 0. Null rain or wind is allowed and wind has no upper bound."""
    t, p, w = F.col("temperature_c"), F.col("precipitation_prob"), F.col("wind_speed_kmh")
    bad_t = t.isNull() | F.isnan(t) | ~t.between(weather.TEMP_MIN_C, weather.TEMP_MAX_C)
    bad_p = F.coalesce(~p.between(weather.RAIN_MIN, weather.RAIN_MAX), F.lit(False))
    bad_w = F.coalesce(w < 0, F.lit(False))
    return bad_t | bad_p | bad_w


def key_profile(raw: DataFrame) -> DataFrame:
    """Per key of the raw table: rows holding it, newest ingest and out-of-range rows."""
    return raw.groupBy(*weather.KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("ingested_at").alias("latest_ingested_at"),
        F.count_if(range_violation()).alias("bad_rows"),
    )


def day_figures(raw: DataFrame) -> DataFrame:
    """Per location and day of valid_at: newest ingest, out-of-range rows and repeated keys.

    A small table (one row per place and day) from which the raw figures of a place or of the
    whole table are summed without reading the raw table again.
    """
    return key_profile(raw).groupBy("location_name", F.to_date("valid_at").alias("valid_date")).agg(
        F.max("latest_ingested_at").alias("latest_ingested_at"),
        F.coalesce(F.sum("bad_rows"), F.lit(0)).cast("bigint").alias("bad_rows"),
        F.count_if(F.col("n_rows") > 1).alias("duplicate_keys"),
    )


def place_days(raw: DataFrame) -> DataFrame:
    """The mart facts and the day figures of every place and day that has raw rows, in one aggregate.

    Every check, gate and page can be derived from this table. A day without a usable hour has
    hours_observed = 0 and is no mart day.
    """
    usable = rollup.plausible()
    again = F.row_number().over(Window.partitionBy(*weather.KEY).orderBy(F.desc("ingested_at"))) == 2
    rows = raw.select(
        "location_name",
        F.to_date("valid_at").alias("valid_date"),
        F.hour("valid_at").cast("bigint").alias("valid_hour"),
        *[F.when(usable, F.col(c)).alias(c) for c in [*weather.MEASURES, "ingested_at"]],
        F.col("ingested_at").alias("loaded_at"),
        range_violation().alias("bad"),
        again.alias("again"),
    )
    return rows.groupBy(*weather.MART_KEY).agg(
        *rollup.day_facts(),
        F.max("loaded_at").alias("latest_ingested_at"),
        F.count_if("bad").alias("bad_rows"),
        F.count_if("again").alias("duplicate_keys"),
    )


def mart_days(days: DataFrame) -> DataFrame:
    """The daily conditions mart held in a place_days table."""
    return days.filter(F.col("hours_observed") > 0).select(*weather.MART_COLUMNS)


def _by_day(table: DataFrame) -> DataFrame:
    """Day figures of a raw table; a table that already has them is taken as it is."""
    return table if "duplicate_keys" in table.columns else day_figures(table)


def _sums() -> list[Column]:
    return [
        F.max("latest_ingested_at").alias("latest_ingested_at"),
        F.coalesce(F.sum("bad_rows"), F.lit(0)).cast("bigint").alias("bad_rows"),
        F.coalesce(F.sum("duplicate_keys"), F.lit(0)).cast("bigint").alias("duplicate_keys"),
    ]


def raw_figures(table: DataFrame) -> DataFrame:
    """One row: newest ingest, out-of-range rows and repeated keys of a raw table or its day figures."""
    return _by_day(table).agg(*_sums())


def raw_figures_by_location(table: DataFrame) -> DataFrame:
    """The same figures per location name."""
    return _by_day(table).groupBy("location_name").agg(*_sums())


def newest_ingest(rows: DataFrame, *key: str) -> DataFrame:
    """The newest ingest of a log or raw table, per key if one is given."""
    return rows.groupBy(*key).agg(F.max("ingested_at").alias("latest_ingested_at"))


def is_fresh(latest: Column, as_of: Column) -> Column:
    """Age strictly under the limit; no data or an unknown age fails."""
    return F.coalesce(micros_between(latest, as_of) < F.lit(LIMIT_MICROS), F.lit(False))


# ---- table-wide checks -----------------------------------------------------------------------


def check_freshness(raw: DataFrame, as_of: Column) -> DataFrame:
    """Blocking: is the newest ingest less than 24 hours old at as_of?"""
    latest = F.col("latest_ingested_at")
    passed = is_fresh(latest, as_of)
    return newest_ingest(raw).select(
        F.lit("freshness").alias("name"),
        passed.alias("passed"),
        F.lit(True).alias("blocking"),
        status(passed, F.lit(True)).alias("status"),
        latest.alias("latest_ingested_at"),
        hours_between(latest, as_of).alias("age_hours"),
    )


def _coverage_figures(mart: DataFrame, today: Column) -> DataFrame:
    return mart.agg(F.count_if(F.col("valid_date") == today).alias("observed"))


def check_coverage(mart: DataFrame, as_of: Column, zone: str = weather.DEFAULT_ZONE) -> DataFrame:
    """Blocking: does the mart hold at least one row for today in the check's zone?"""
    today = local_date(as_of, zone)
    passed = F.coalesce(F.col("observed") > 0, F.lit(False))
    return _coverage_figures(mart, today).select(
        F.lit("today_present").alias("name"),
        passed.alias("passed"),
        F.lit(True).alias("blocking"),
        status(passed, F.lit(True)).alias("status"),
        today.alias("today"),
        F.col("observed"),
    )


def _completeness_figures(mart: DataFrame) -> DataFrame:
    """One row: number of partial days and the first three (by date, then location)."""
    partial = mart.filter(F.col("hours_observed") < weather.MIN_HOURS_PER_DAY)
    counted = partial.agg(F.count(F.lit(1)).alias("observed")).select(
        "observed", F.lit(None).cast("array<struct<valid_date:date,location_name:string>>").alias("firsts")
    )
    firsts = (
        partial.select("valid_date", "location_name")
        .orderBy("valid_date", "location_name")
        .limit(FIRST_PARTIAL_DAYS)
        .agg(F.array_sort(F.collect_list(F.struct("valid_date", "location_name"))).alias("firsts"))
        .select(F.lit(None).cast("bigint").alias("observed"), "firsts")
    )
    return counted.unionByName(firsts).agg(
        F.max("observed").alias("observed"), F.max("firsts").alias("firsts")
    )


def check_completeness(mart: DataFrame) -> DataFrame:
    """Warning only: days with fewer than 20 observed hours, and the first three of them."""
    passed = F.col("observed") == 0
    return _completeness_figures(mart).select(
        F.lit("day_completeness").alias("name"),
        passed.alias("passed"),
        F.lit(False).alias("blocking"),
        status(passed, F.lit(False)).alias("status"),
        F.col("observed"),
        F.transform("firsts", lambda s: s["valid_date"]).alias("first_dates"),
        F.transform("firsts", lambda s: s["location_name"]).alias("first_locations"),
    )


def check_ranges(raw: DataFrame) -> DataFrame:
    """Blocking: raw rows, over all history, with impossible or missing values."""
    passed = F.col("bad_rows") == 0
    return raw_figures(raw).select(
        F.lit("value_ranges").alias("name"),
        passed.alias("passed"),
        F.lit(True).alias("blocking"),
        status(passed, F.lit(True)).alias("status"),
        F.col("bad_rows").alias("observed"),
    )


def check_grain(raw: DataFrame) -> DataFrame:
    """Blocking: keys held by more than one raw row (keys, not surplus rows)."""
    passed = F.col("duplicate_keys") == 0
    return raw_figures(raw).select(
        F.lit("grain_unique").alias("name"),
        passed.alias("passed"),
        F.lit(True).alias("blocking"),
        status(passed, F.lit(True)).alias("status"),
        F.col("duplicate_keys").alias("observed"),
    )


def _row(name: str, passed: Column, blocking: bool, observed: Column, detail: Column) -> Column:
    return F.struct(
        F.lit(name).alias("name"),
        passed.alias("passed"),
        F.lit(blocking).alias("blocking"),
        status(passed, F.lit(blocking)).alias("status"),
        observed.cast("bigint").alias("observed"),
        detail.alias("detail"),
    )


def quality_report(raw: DataFrame, mart: DataFrame, as_of: Column, zone: str = weather.DEFAULT_ZONE) -> DataFrame:
    """The five checks, one row each, with severity and a detail that states the observed figure."""
    latest = F.col("latest_ingested_at")
    fresh = is_fresh(latest, as_of)
    seconds = whole_seconds_between(latest, as_of)
    fresh_detail = F.when(latest.isNull(), F.lit("the raw table is empty")).otherwise(
        F.format_string(
            f"newest load is %.1f hours (%d s) old; allowed: {weather.FRESHNESS_LIMIT_HOURS} hours",
            hours_between(latest, as_of),
            seconds,
        )
    )
    bad, dups = F.col("bad_rows"), F.col("duplicate_keys")
    raw_rows = raw_figures(raw).select(
        F.inline(
            F.array(
                _row("freshness", fresh, True, seconds, fresh_detail),
                _row("value_ranges", bad == 0, True, bad, F.format_string("rows with impossible values: %d", bad)),
                _row("grain_unique", dups == 0, True, dups, F.format_string("keys held more than once: %d", dups)),
            )
        )
    )
    today = local_date(as_of, zone)
    n = F.col("observed")
    coverage = _coverage_figures(mart, today).select(
        F.inline(
            F.array(
                _row(
                    "today_present",
                    F.coalesce(n > 0, F.lit(False)),
                    True,
                    n,
                    F.format_string("places with a forecast for %2$s: %1$d", n, F.coalesce(today.cast("string"), F.lit("an unknown day"))),
                )
            )
        )
    )
    firsts = F.array_join(
        F.transform("firsts", lambda s: F.concat(s["valid_date"].cast("string"), F.lit(" "), s["location_name"])),
        ", ",
    )
    completeness = _completeness_figures(mart).select(
        F.inline(
            F.array(
                _row(
                    "day_completeness",
                    n == 0,
                    False,
                    n,
                    F.when(n == 0, F.lit("every day has enough hours (short days: 0)")).otherwise(
                        F.format_string("days short of hours: %d, beginning with %s", n, firsts)
                    ),
                )
            )
        )
    )
    return raw_rows.unionByName(coverage).unionByName(completeness)


def report_lines(report: DataFrame) -> DataFrame:
    """The printable line of each check: 'name: STATUS (detail)'."""
    return report.select("name", F.format_string("%s: %s (%s)", "name", "status", "detail").alias("line"))


def gate(report: DataFrame) -> DataFrame:
    """One row: open only if every blocking check passed.

    A blocking check whose outcome is null, or that is missing from the report, counts as
    failed, so an empty input closes the gate. failed lists names in check order.
    """
    order = F.array(*[F.lit(n) for n in weather.BLOCKING_CHECKS])
    broken = F.col("blocking") & ~F.coalesce(F.col("passed"), F.lit(False))
    agg = report.agg(
        F.collect_set(F.when(broken, F.col("name"))).alias("broken"),
        F.collect_set(F.when(F.col("blocking"), F.col("name"))).alias("present"),
        F.count(F.lit(1)).cast("int").alias("checks_run"),
    )
    failed = F.filter(order, lambda n: F.array_contains("broken", n) | ~F.array_contains("present", n))
    return agg.select(failed.alias("failed"), "checks_run").select(
        (F.size("failed") == 0).alias("gate_open"),
        "failed",
        F.when(F.size("failed") == 0, F.lit("none")).otherwise(F.array_join("failed", ", ")).alias("summary"),
        "checks_run",
    )


def freshness_tiers(raw: DataFrame, as_of: Column) -> DataFrame:
    """One row: pass, warn after 8 hours, error after 24 hours or with no data."""
    latest = F.col("latest_ingested_at")
    age = micros_between(latest, as_of)
    tier = (
        F.when(latest.isNull() | (age > LIMIT_MICROS), "error").when(age > WARN_MICROS, "warn").otherwise("pass")
    )
    return newest_ingest(raw).select(latest, hours_between(latest, as_of).alias("age_hours"), tier.alias("tier"))


def schema_tests(staged: DataFrame, mart: DataFrame) -> DataFrame:
    """Declared column tests with failure counts: not-null and accepted ranges on staging;
    not-null and a unique (location_name, valid_date) on the mart. Null passes a range test."""
    t, p = F.col("temperature_c"), F.col("precipitation_prob")

    def test(model: str, column: str, kind: str, failures: Column) -> Column:
        return F.struct(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.lit(kind).alias("test"),
            failures.cast("bigint").alias("failures"),
        )

    stg = staged.agg(
        F.count_if(F.col("valid_at").isNull()).alias("a"),
        F.count_if(F.col("location_name").isNull()).alias("b"),
        F.count_if(~t.between(weather.TEMP_MIN_C, weather.TEMP_MAX_C) | F.isnan(t)).alias("c"),
        F.count_if(~p.between(weather.RAIN_MIN, weather.RAIN_MAX)).alias("d"),
    ).select(
        F.inline(
            F.array(
                test("stg_weather_hourly", "valid_at", "not_null", F.col("a")),
                test("stg_weather_hourly", "location_name", "not_null", F.col("b")),
                test("stg_weather_hourly", "temperature_c", "accepted_range", F.col("c")),
                test("stg_weather_hourly", "precipitation_prob", "accepted_range", F.col("d")),
            )
        )
    )
    per_key = mart.groupBy(*weather.MART_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("valid_date").isNull()).alias("null_dates"),
        F.count_if(F.col("hours_observed").isNull()).alias("null_hours"),
    )
    mrt = per_key.agg(
        F.coalesce(F.sum("null_dates"), F.lit(0)).alias("a"),
        F.coalesce(F.sum("null_hours"), F.lit(0)).alias("b"),
        F.count_if(F.col("n") > 1).alias("c"),
    ).select(
        F.inline(
            F.array(
                test("daily_conditions", "valid_date", "not_null", F.col("a")),
                test("daily_conditions", "hours_observed", "not_null", F.col("b")),
                test("daily_conditions", "location_name,valid_date", "unique_combination", F.col("c")),
            )
        )
    )
    return stg.unionByName(mrt).withColumn("passed", F.col("failures") == 0)


# ---- per-place checks ------------------------------------------------------------------------


def places_today(places: DataFrame, as_of: Column) -> DataFrame:
    """place_id, name, timezone and local_today at as_of (null for a null or unknown zone)."""
    return places.select("place_id", "name", "timezone", local_date(as_of, F.col("timezone")).alias("local_today"))


def _by_name(places: DataFrame, per_location: DataFrame) -> DataFrame:
    """Left join per-location figures onto places by exact name; unknown names are ignored."""
    return places.join(per_location, places["name"] == per_location["location_name"], "left").drop("location_name")


def freshness_by_location(raw: DataFrame, places: DataFrame, as_of: Column) -> DataFrame:
    latest = F.col("latest_ingested_at")
    return _by_name(places.select("place_id", "name"), newest_ingest(raw, "location_name")).select(
        "place_id", "name", latest, hours_between(latest, as_of).alias("age_hours"), is_fresh(latest, as_of).alias("passed")
    )


def coverage_by_location(mart: DataFrame, places: DataFrame, as_of: Column) -> DataFrame:
    """Mart rows for each place's own local today; a null local today fails."""
    p = places_today(places, as_of)
    days = mart.select(F.col("location_name").alias("m_name"), F.col("valid_date").alias("m_date"))
    hits = p.join(days, (p["name"] == days["m_name"]) & (p["local_today"] == days["m_date"]), "left")
    return hits.groupBy("place_id", "name", "local_today").agg(F.count("m_name").alias("observed")).select(
        "place_id", "name", "local_today", "observed", (F.col("observed") > 0).alias("passed")
    )


def ranges_by_location(raw: DataFrame, places: DataFrame) -> DataFrame:
    observed = F.coalesce(F.col("bad_rows"), F.lit(0)).cast("bigint")
    return _by_name(places.select("place_id", "name"), raw_figures_by_location(raw)).select(
        "place_id", "name", observed.alias("observed"), (observed == 0).alias("passed")
    )


def completeness_by_location(mart: DataFrame, places: DataFrame) -> DataFrame:
    """Partial days per place and the first three by date.

    The first three come from a per-location row_number limited to 3, which Spark applies
    before the shuffle, so no task gathers a place's whole history.
    """
    partial = mart.filter(F.col("hours_observed") < weather.MIN_HOURS_PER_DAY).select("location_name", "valid_date")
    counts = partial.groupBy("location_name").agg(F.count(F.lit(1)).alias("observed"))
    rank = F.row_number().over(Window.partitionBy("location_name").orderBy("valid_date"))
    firsts = (
        partial.withColumn("_rank", rank)
        .filter(F.col("_rank") <= FIRST_PARTIAL_DAYS)
        .groupBy("location_name")
        .agg(F.array_sort(F.collect_list("valid_date")).alias("first_dates"))
    )
    per_loc = counts.join(firsts, "location_name")
    observed = F.coalesce(F.col("observed"), F.lit(0)).cast("bigint")
    passed = observed == 0
    return _by_name(places.select("place_id", "name"), per_loc).select(
        "place_id",
        "name",
        observed.alias("observed"),
        F.coalesce(F.col("first_dates"), F.array().cast("array<date>")).alias("first_dates"),
        passed.alias("passed"),
        status(passed, F.lit(False)).alias("status"),
    )


def _place_figures(per_location: DataFrame, mart: DataFrame, places: DataFrame, as_of: Column) -> DataFrame:
    """Per place: freshness, coverage, range and grain figures in one frame."""
    figures = _by_name(places.select("place_id", "name"), per_location)
    coverage = coverage_by_location(mart, places, as_of).select(
        F.col("place_id").alias("c_place_id"), F.col("observed").alias("today_rows")
    )
    return figures.join(coverage, figures["place_id"] == coverage["c_place_id"], "left").drop("c_place_id")


def failed_names(flags: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in flags]))


def gate_by_location(raw: DataFrame, mart: DataFrame, places: DataFrame, as_of: Column) -> DataFrame:
    """Per place: open only if freshness, coverage, ranges and grain all pass."""
    return gate_from_figures(raw_figures_by_location(raw), mart, places, as_of)


def gate_from_figures(per_location: DataFrame, mart: DataFrame, places: DataFrame, as_of: Column) -> DataFrame:
    """The per-place gate from per-location raw figures and the mart."""
    f = _place_figures(per_location, mart, places, as_of)
    fresh = is_fresh(F.col("latest_ingested_at"), as_of)
    covered = F.coalesce(F.col("today_rows") > 0, F.lit(False))
    in_range = F.coalesce(F.col("bad_rows"), F.lit(0)) == 0
    unique = F.coalesce(F.col("duplicate_keys"), F.lit(0)) == 0
    flags = [("freshness", fresh), ("today_present", covered), ("value_ranges", in_range), ("grain_unique", unique)]
    return f.select(
        "place_id",
        "name",
        fresh.alias("fresh"),
        covered.alias("covered"),
        in_range.alias("in_range"),
        unique.alias("unique_grain"),
        (fresh & covered & in_range & unique).alias("gate_open"),
        failed_names(flags).alias("failed"),
    )


def quality_report_by_location(raw: DataFrame, mart: DataFrame, places: DataFrame, as_of: Column) -> DataFrame:
    """The five checks per place, one row per place and check, with severity."""
    f = _place_figures(raw_figures_by_location(raw), mart, places, as_of)
    comp = completeness_by_location(mart, places).select(
        F.col("place_id").alias("k_place_id"), F.col("observed").alias("partial_days")
    )
    f = f.join(comp, f["place_id"] == comp["k_place_id"], "left")
    latest = F.col("latest_ingested_at")
    bad = F.coalesce(F.col("bad_rows"), F.lit(0))
    dups = F.coalesce(F.col("duplicate_keys"), F.lit(0))
    today_rows = F.coalesce(F.col("today_rows"), F.lit(0))
    partial = F.coalesce(F.col("partial_days"), F.lit(0))

    def check(name: str, passed: Column, blocking: bool, observed: Column) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            passed.alias("passed"),
            F.lit(blocking).alias("blocking"),
            status(passed, F.lit(blocking)).alias("status"),
            observed.cast("bigint").alias("observed"),
        )

    rows = F.array(
        check("freshness", is_fresh(latest, as_of), True, whole_seconds_between(latest, as_of)),
        check("today_present", today_rows > 0, True, today_rows),
        check("day_completeness", partial == 0, False, partial),
        check("value_ranges", bad == 0, True, bad),
        check("grain_unique", dups == 0, True, dups),
    )
    return f.select("place_id", "name", F.inline(rows))

