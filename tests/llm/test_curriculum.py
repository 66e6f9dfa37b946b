"""Tests for per-source curriculum targets and schedule-based training order."""

from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import jobs
from shelfcast.llm.curriculum import plan_curriculum, build_ramp_schedules
from tests.llm.corpora import make_documents, with_conflicting_columns
from tests.support import make_df, collect_rounded, to_pandas, collect_tuples

SIZE_SCHEMA = "doc_id long, source string, size long"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def test_cumulative_source_sizes_match_integrated_schedules(spark):
    weights = {"fading": [4, 0, 0], "late": [0, 0, 4], "peak": [1, 5, 1], None: [2]}
    rows = [(n, list(weights)[n % 4], 1 + n % 7) for n in range(2000)]
    sizes_df = with_conflicting_columns(make_df(spark, SIZE_SCHEMA, rows))
    plan = plan_curriculum(
        sizes_df, make_df(spark, SCHEDULE_SCHEMA, weights.items()), budget=7000
    )
    expected_targets = [(None, 2000), ("fading", 1000), ("late", 1000), ("peak", 3000)]
    assert collect_rounded(plan.targets, "source", "target") == expected_targets

    stream_pdf = to_pandas(plan.stream).sort_values("position").fillna("none")
    assert (
        stream_pdf.position == stream_pdf["size"].cumsum() - stream_pdf["size"]
    ).all()
    assert stream_pdf[stream_pdf.source == "peak"].epoch.is_monotonic_increasing
    for source, knots in weights.items():
        for progress in [0.1, 0.35, 0.5, 0.8, 1]:
            grid = np.linspace(0, progress, 2001)
            integral = np.trapezoid(
                np.interp(grid, np.linspace(0, 1, len(knots)), knots), grid
            )
            prefix_pdf = stream_pdf[
                (stream_pdf.source == (source or "none"))
                & (stream_pdf.progress <= progress)
            ]
            assert prefix_pdf["size"].sum() == pytest.approx(1000 * integral, abs=3.6)
    assert stream_pdf.progress.is_monotonic_increasing
    assert [
        row.doc_id for row in plan.arrange(sizes_df).collect()
    ] == stream_pdf.doc_id.tolist()

    repartitioned_plan = plan_curriculum(
        sizes_df.repartition(5), make_df(spark, SCHEDULE_SCHEMA, weights.items()), 7000
    )
    assert collect_tuples(repartitioned_plan.stream) == collect_tuples(plan.stream)


def test_handles_invalid_sizes_and_schedules_and_infeasible_budget(spark):
    rows = [
        (1, "a", 4),
        (1, "a", 4),
        (2, "a", None),
        (3, "a", -2),
        (None, "a", 9),
        (4, "empty", 0),
    ]
    rows += [(5, "unlisted", 7), (6, "broken", 7), (7, "blank", 7)]
    weights = [("a", [1]), ("a", [0]), ("empty", [1]), ("absent", [1])]
    weights += [("blank", []), ("blank", None), ("broken", [None, -1, float("nan")])]
    sizes_df = make_df(spark, SIZE_SCHEMA, rows)
    schedules_df = make_df(spark, SCHEDULE_SCHEMA, weights)
    plan = plan_curriculum(sizes_df, schedules_df, max_epochs=2)
    assert collect_rounded(plan.targets.where("target != 0"), "source", "target") == [
        ("a", 8)
    ]
    assert collect_tuples(plan.stream, "doc_id", "epoch", "position") == [
        (1, 0, 0),
        (1, 1, 4),
    ]


def test_ramp_starts_uniform_unless_a_final_weight_would_be_negative(spark):
    def collect_ramps(*weights):
        return collect_tuples(
            build_ramp_schedules(
                make_df(spark, "source int, weight int", enumerate(weights))
            )
        )

    assert collect_ramps(1, 3) == [(0, [2, 0]), (1, [2, 4])]
    assert collect_ramps(1, 9) == [(0, [2, 0]), (1, [8, 10])]


def test_source_mix_job_redistributes_budget_from_capped_sources(spark, tmp_path):
    # In code point order, the source weights are 1, 2, 3, 1. "b" is capped first, then "a".
    counts = {"Z": 60, "a": 11, "b": 2, None: 27}
    sources = list(Counter(counts).elements())
    rows = [(n, "two words", "en", source) for n, source in enumerate(sources)] + [
        (-1, None)
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    mix_pdf = to_pandas(jobs.source_mix(spark, str(tmp_path))).fillna(
        {"source": "none"}
    )
    totals_pdf = mix_pdf.groupby("source").agg(
        {"source_size": "max", "target": "max", "taken": "sum"}
    )
    assert totals_pdf.source_size.to_dict() == {"Z": 120, "a": 22, "b": 4, "none": 54}
    assert totals_pdf.target.to_dict() == {"Z": 61, "a": 66, "b": 12, "none": 61}
    assert ((totals_pdf.taken - totals_pdf.target).abs() <= 1).all()
    assert len(mix_pdf) == 101 and (mix_pdf.taken <= 3 * mix_pdf["size"]).all()


def test_source_mix_job_handles_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.source_mix(spark, str(tmp_path)).isEmpty()
