"""Audit filter overlap by counting what each filter removes under every possible ordering.

Texts are scanned once by the byte transducer. A document's outcome under any ordering depends only on the set of
filters it fails, so documents are aggregated by that set and all orderings are derived from those few counts. No text
is shuffled, and a skewed ``part`` value that covers most documents shuffles no more rows than any other.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from coverline.functions.sql import aggregate, with_columns, literal, quote
from coverline.llm.tables import fingerprint, make_batch_udf, to_valid_utf8
from coverline.llm.transducer import MEASURES, measure_texts
from coverline.operators.relational import lookup_join
from coverline.workspace import stored

# Failure conditions: too short, too repetitive, too many capitals, any symbol, or a duplicate of an earlier document.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_copy",
}
MAX_FILTERS = 7


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = FILTERS,
    part: str = "source",
) -> DataFrame:
    """Return document counts for each combination of ``part``, ``filter_order`` and ``step``.

    ``kept``          Documents remaining after the step.
    ``removed``       Documents removed by the step; ``good_lost`` and ``toxic_lost`` count those with each label.
    ``redundant``     Documents that fail the step's filter but were removed earlier.
    ``unique_fails``  Documents that fail only this filter.
    ``shapley``       Documents removed by the filter, summed over all orderings.

    ``filters`` maps a letter to a SQL failure condition on the columns of :func:`measure_documents`, whose null and
    duplicate handling also applies here. A document passes if the condition is null. ``labels`` must have ``doc_id``,
    ``quality`` and ``toxic``. If a document has multiple labels, any 1 counts. Empty input produces no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, each named by one letter"
        )
    failure_mask = " + ".join(
        f"IF({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(filters.values())
    )
    flagged = measure_documents(docs, part).selectExpr(
        "doc_id", "part", f"{failure_mask} AS failed"
    )
    doc_labels = aggregate(
        labels,
        ["doc_id"],
        {"good": "bool_or(quality = 1)", "toxic": "bool_or(toxic = 1)"},
    )
    count_exprs = {
        "n": "count(*)",
        "n_good": "count_if(good)",
        "n_toxic": "count_if(toxic)",
    }
    failure_counts = aggregate(
        flagged.join(doc_labels, "doc_id", "left"), ["part", "failed"], count_exprs
    )
    part_counts = aggregate(
        failure_counts,
        ["part"],
        {"patterns": "collect_list(struct(failed, n, n_good, n_toxic))"},
    )

    def sum_if(condition: str, weight: str = "it.n") -> str:
        return (
            f"aggregate(patterns, 0L, (sum, it) -> sum + IF({condition}, {weight}, 0))"
        )

    fails_filter = "it.failed & own != 0"
    is_removed = "it.failed & (earlier | own) = own"
    metric_exprs = {
        "kept": sum_if("it.failed & (earlier | own) = 0"),
        "removed": sum_if(is_removed),
        "redundant": sum_if(f"{fails_filter} AND it.failed & earlier != 0"),
        "unique_fails": sum_if("it.failed = own"),
        "good_lost": sum_if(is_removed, "it.n_good"),
        "toxic_lost": sum_if(is_removed, "it.n_toxic"),
        # Among the filters a document fails, each runs first in an equal fraction of the orderings.
        "shapley": sum_if(
            fails_filter,
            f"it.n * ({math.factorial(len(filters))} DIV bit_count(it.failed))",
        ),
    }
    steps = part_counts.selectExpr("*", f"inline({_build_steps_sql(list(filters))})")
    return with_columns(steps, metric_exprs).select(
        "part", "filter_order", "step", *metric_exprs
    )


def measure_documents(docs: DataFrame, part: str = "source") -> DataFrame:
    """Return ``doc_id``, ``part``, the transducer's ``MEASURES`` of the full ``text``, and ``is_copy`` for each row.

    ``is_copy`` is true if any row with a smaller id has the same text. Rows that share both id and text are therefore
    not duplicates of each other, and rows with a null id are excluded from duplicate detection. A null text or part is
    treated as an empty string. Other columns are ignored.
    """
    stats_udf = make_batch_udf(
        docs.sparkSession,
        measure_texts,
        f"struct<{', '.join(f'{n}: bigint' for n in MEASURES)}>",
    )
    texts = docs.selectExpr(
        "doc_id",
        f"coalesce(string({quote(part)}), '') AS part",
        f"{to_valid_utf8()} AS text",
    )
    doc_stats = texts.withColumn("measures", stats_udf("text"))
    doc_stats = stored(
        doc_stats.selectExpr(
            "doc_id", "part", "measures.*", f"{fingerprint('text')} AS digest"
        )
    )
    id_ranges = aggregate(
        doc_stats, ["digest"], {"first_id": "min(doc_id)", "last_id": "max(doc_id)"}
    )
    joined = lookup_join(
        doc_stats, id_ranges.filter("first_id < last_id"), ["digest"], "left"
    )
    return joined.selectExpr(
        "doc_id", "part", *MEASURES, "coalesce(first_id < doc_id, false) AS is_copy"
    )


def _build_steps_sql(filter_names: list[str]) -> str:
    """Build a SQL array of all steps of all orderings, with bitmasks for each step's ``own`` and ``earlier`` filters."""
    steps = []
    for order in itertools.permutations(filter_names):
        masks = [1 << filter_names.index(name) for name in order]
        steps += [
            {
                "filter_order": "".join(order),
                "step": step_idx + 1,
                "own": mask,
                "earlier": sum(masks[:step_idx]),
            }
            for step_idx, mask in enumerate(masks)
        ]
    schema = "array<struct<filter_order: string, step: int, own: int, earlier: int>>"
    return f"from_json({literal(json.dumps(steps))}, {literal(schema)})"
