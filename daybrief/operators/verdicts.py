"""Yes/no verdicts with the reasons that decided them, as column expressions over mart rows.

Limits are columns, so they can be literals (the defaults) or come from a joined profiles table:
they are applied when serving, never baked into the mart.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief import weather
from daybrief.functions.numbers import fmt1


@dataclass(frozen=True)
class Limits:
    """Threshold columns of the two verdicts."""

    max_bike_wind_kmh: Column
    max_bike_precip_prob: Column
    min_run_temp_c: Column
    max_run_temp_c: Column

    @staticmethod
    def literal(t: weather.Thresholds = weather.DEFAULT_THRESHOLDS) -> Limits:
        return Limits(
            F.lit(t.max_bike_wind_kmh),
            F.lit(t.max_bike_precip_prob),
            F.lit(t.min_run_temp_c),
            F.lit(t.max_run_temp_c),
        )

    @staticmethod
    def from_columns(prefix: str = "") -> Limits:
        return Limits(
            F.col(f"{prefix}max_bike_wind_kmh"),
            F.col(f"{prefix}max_bike_precip_prob"),
            F.col(f"{prefix}min_run_temp_c"),
            F.col(f"{prefix}max_run_temp_c"),
        )


def _fill(template: str, **values: Column) -> Column:
    """Substitute {name} placeholders of a wording template with text columns."""
    parts: list[Column] = []
    rest = template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        if head:
            parts.append(F.lit(head))
        parts.append(values[name])
    if rest:
        parts.append(F.lit(rest))
    return F.concat(*parts)


def decide(rules: Sequence[tuple[Column, Column]], summary: Column) -> tuple[Column, Column]:
    """(answer, reasons) of a rule list: each rule is (breaks, reason text).

    The answer is yes when no rule breaks; a rule that evaluates to null does not break. The
    reasons are those of the broken rules in order, or the summary alone when none broke.
    """
    broken = [F.coalesce(cond, F.lit(False)) for cond, _ in rules]
    answer = ~reduce(lambda a, b: a | b, broken)
    fired = F.array_compact(F.array(*[F.when(b, text) for b, (_, text) in zip(broken, rules)]))
    reasons = F.when(F.size(fired) > 0, fired).otherwise(F.array(summary))
    return answer, reasons


def bike(limits: Limits) -> tuple[Column, Column]:
    """Bike to work: no if commute rain or commute wind exceeds its limit; missing counts as 0."""
    rain = F.coalesce(F.col("commute_precip_prob_max"), F.lit(0))
    wind = F.coalesce(F.col("commute_wind_max_kmh"), F.lit(0.0))
    rain_text, wind_text = rain.cast("string"), fmt1(wind)
    rules = [
        (rain > limits.max_bike_precip_prob, _fill(weather.BIKE_RAIN_REASON, rain=rain_text)),
        (wind > limits.max_bike_wind_kmh, _fill(weather.BIKE_WIND_REASON, wind=wind_text)),
    ]
    return decide(rules, _fill(weather.BIKE_SUMMARY, rain=rain_text, wind=wind_text))


def run(limits: Limits) -> tuple[Column, Column]:
    """Run outside: no if the daylight mean is below the minimum or above the maximum.

    A missing mean breaks neither rule. Daylight rain is reported but never decides.
    """
    temp = F.col("daylight_temp_avg_c")
    rain = F.coalesce(F.col("daylight_precip_prob_max"), F.lit(0))
    temp_text = F.coalesce(fmt1(temp), F.lit(weather.MISSING_NUMBER))
    rules = [
        (temp < limits.min_run_temp_c, _fill(weather.RUN_COLD_REASON, temp=temp_text)),
        (temp > limits.max_run_temp_c, _fill(weather.RUN_HOT_REASON, temp=temp_text)),
    ]
    return decide(rules, _fill(weather.RUN_SUMMARY, temp=temp_text, rain=rain.cast("string")))


def render_line(answer: Column, question: str, reasons: Column) -> Column:
    """A fixed-width verdict line: mark, question padded to 22 characters, reasons joined by '; '."""
    mark = F.when(answer, F.lit("YES")).otherwise(F.lit("NO "))
    why = F.when(F.size(reasons) > 0, F.array_join(reasons, "; ")).otherwise(F.lit(weather.NO_REASONS))
    return F.format_string(f"  %s  %-{weather.QUESTION_WIDTH}s %s", mark, F.lit(question), why)


def with_verdicts(mart: DataFrame, limits: Limits, keep: Sequence[str | Column]) -> DataFrame:
    """keep columns plus bike_ok, bike_reasons, run_ok, run_reasons."""
    bike_ok, bike_reasons = bike(limits)
    run_ok, run_reasons = run(limits)
    return mart.select(
        *keep,
        bike_ok.alias("bike_ok"),
        bike_reasons.alias("bike_reasons"),
        run_ok.alias("run_ok"),
        run_reasons.alias("run_reasons"),
    )


def verdict_lines(mart: DataFrame, limits: Limits, keep: Sequence[str | Column]) -> DataFrame:
    """keep columns plus the rendered bike_line and run_line."""
    bike_ok, bike_reasons = bike(limits)
    run_ok, run_reasons = run(limits)
    return mart.select(
        *keep,
        render_line(bike_ok, weather.BIKE_QUESTION, bike_reasons).alias("bike_line"),
        render_line(run_ok, weather.RUN_QUESTION, run_reasons).alias("run_line"),
    )
