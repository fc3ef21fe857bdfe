"""Resample a corpus to match target token shares per source and domain.

A document belongs to its source, and to each domain in proportion to the classifier's posterior: a
sampling rate of r adds ``r * tokens * posterior`` to each domain's expected total. Sources and
domains overlap, so no rate can be derived from a single target. All rates are fitted jointly by
projected gradient descent on the squared residuals between the totals and their targets.

Each residual is weighted by the inverse of its baseline total (before resampling), and each
document's step by the inverse of its token count. This bounds the curvature, so a fixed step size
is safe. A step holds one adjustment per target, and a rate can be recomputed from a document's
memberships and the step history. Rates are therefore not stored between steps, and tasks return
only totals. With few sources, the adjustments are shipped in the task closure; with many, they are
stored in a table that is joined to the documents. Both paths give the same rates.

Plain gradient descent converges slowly when a source nearly coincides with a domain, so the fit
uses momentum (Beck and Teboulle, 2009) with an adaptive restart whenever the loss increases
(O'Donoghue and Candes, 2015). Totals are linear in the rates, so the lookahead needs no extra pass.
"""

import warnings
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphmill.functions.batches import as_lists, as_matrix
from glyphmill.llm.arrays import split_words
from glyphmill.llm.corpus import (
    Batches,
    prepare_join_side,
    map_batches,
    select_texts,
    text_or_empty,
)
from glyphmill.llm.domain_classifier import DomainClassifier
from glyphmill.sources.scratch import materialize

# A target is met when its residual is within both TOLERANCE of all tokens and FLATTENED_TOLERANCE
# of its own size. The second bound is needed because each target is tiny when there are many
# sources. The fit stops when all are met, or when no total changes by a tenth of its tolerance.
TOLERANCE = 1e-4
FLATTENED_TOLERANCE = 1e-3

# Default weights are the baseline shares raised to this power, which upsamples small groups.
FLATTENING_EXPONENT = 0.5

# Above this many sources, totals and adjustments are stored in a table instead of in memory.
SOURCES_IN_MEMORY = 1024

# The warning counts all missed targets but lists only this many of the largest residuals.
MAX_REPORTED_GAPS = 20

Weights = Mapping[str | None, float]


class MissedTargetsWarning(UserWarning):
    """The fit converged without meeting all of its targets."""


class GradientStep(NamedTuple):
    """A momentum coefficient and one rate adjustment per target (domains first, then sources)."""

    momentum: float
    push: np.ndarray


class FitProgress(NamedTuple):
    """Token totals before and after the last step, with their targets, as arrays or as columns."""

    target: np.ndarray | Column
    scale: np.ndarray | Column
    tolerance: np.ndarray | Column
    before: np.ndarray | Column
    expected: np.ndarray | Column

    def push(self, momentum: float) -> np.ndarray | Column:
        """Return the weighted residuals at the momentum lookahead point."""
        return (
            self.expected + momentum * (self.expected - self.before) - self.target
        ) / self.scale

    def missed(self) -> np.ndarray | Column:
        """Return whether each total is outside the tolerance of its target."""
        return (self.expected - self.target) ** 2 > self.tolerance**2

    def signs(self) -> list[np.ndarray | Column]:
        """Return convergence metrics per total: missed flag, changed flag and change in loss."""
        changed = (10 * (self.expected - self.before)) ** 2 > self.tolerance**2
        loss_delta = (self.expected - self.target) ** 2 - (
            self.before - self.target
        ) ** 2
        return [self.missed(), changed, loss_delta / self.scale]


class DescentState(NamedTuple):
    """The history of gradient steps.

    The last source is None, a catch-all for unlisted sources. ``sources`` is empty if sources have
    no targets or are stored in a table.
    """

    n_domains: int
    sources: Sequence[str | None]
    max_rate: float | None
    steps: Sequence[GradientStep] = ()

    def rates(self, posteriors: np.ndarray, sources: pa.Array) -> np.ndarray:
        """Compute sampling rates by replaying the steps from 1, clipping to the bounds after each.

        ``sources`` holds source names, or lists of adjustments when a source table is used.
        """
        if pa.types.is_list(sources.type):
            source_adjustments = as_matrix(sources, len(self.steps)).T
        else:
            indices = self.n_domains + self._number(sources)
            source_adjustments = (
                adj[indices] if self.sources else 0 for _, adj in self.steps
            )
        prev_rates = rates = np.ones(len(posteriors))
        for (momentum, adj), source_adj in zip(self.steps, source_adjustments):
            gradient = posteriors @ adj[: self.n_domains] + source_adj
            lookahead = rates + momentum * (rates - prev_rates)
            prev_rates = rates
            rates = np.clip(lookahead - gradient, 0, self.max_rate)
        return rates

    def totals(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the expected token totals per domain and source for a batch of documents."""
        posteriors = as_matrix(batch["posterior"], self.n_domains)
        sources = batch["source"]
        tokens = batch["n_tokens"].to_numpy() * self.rates(posteriors, sources)
        by_source = np.bincount(self._number(sources), tokens, len(self.sources))
        return np.concatenate([tokens @ posteriors, by_source[: len(self.sources)]])

    def _number(self, sources: pa.Array) -> np.ndarray:
        known_sources = pa.array(self.sources[:-1], sources.type)
        return (
            pc.index_in(sources, known_sources).fill_null(len(known_sources)).to_numpy()
        )


class Mixture(NamedTuple):
    """A fitted mixture.

    ``members`` has the ``doc_id``, ``source``, ``n_tokens`` and ``posterior`` of each document.
    The ``target`` and ``expected`` token totals are keyed by ("domain", name) and ("source", name).
    If there are too many sources to hold in memory, they are stored in ``source_table`` instead,
    whose columns include ``source``, ``target``, ``expected`` and ``pushes`` (step adjustments).
    """

    classifier: DomainClassifier
    source: Column
    members: DataFrame
    descent: DescentState
    target: dict[tuple[str, str | None], float]
    expected: dict[tuple[str, str | None], float]
    source_table: DataFrame | None = None


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Weights | None = None,
    source_column: str | None = None,
    source_weights: Weights | None = None,
    total_tokens: int | None = None,
    max_rate: float | None = None,
) -> Mixture:
    """Fit non-negative sampling rates that split ``total_tokens`` across domains by ``weights``.

    If ``source_column`` is set, sources are jointly fitted to ``source_weights``; null and unlisted
    sources share the weight of the key None. Tokens are words, and the total defaults to the token
    count of ``docs``. Anything omitted from explicit weights gets a target of zero. Without
    ``source_weights``, every source gets its own target.

    Rates have no upper bound unless ``max_rate`` is given. The fit runs until the targets are met
    or the totals stop changing, which happens when targets conflict or are infeasible. In that case
    a ``MissedTargetsWarning`` reports the target and expected token totals.

    Null and empty texts contribute no tokens, duplicate rows are each counted, and rows with a null
    id are dropped. Other columns are ignored, and empty input produces no members.
    """
    source = (F.col(source_column) if source_column else F.lit(None)).cast("string")
    members = _compute_member_stats(
        select_texts(docs, source.alias("source")), classifier
    )
    facets = {"domain": (classifier.domains, weights)}
    sources, source_df = [], None
    if source_column and source_weights is None:
        source_df = members.groupBy("source").agg(
            F.sum("n_tokens").cast("double").alias("expected")
        )
        source_names = [row.source for row in source_df.take(SOURCES_IN_MEMORY + 1)]
        source_df = (
            materialize(source_df) if len(source_names) > SOURCES_IN_MEMORY else None
        )
    else:
        source_names = source_weights
    if source_column and source_df is None:
        sources = [*sorted(name for name in source_names if name is not None), None]
        facets["source"] = sources, source_weights

    descent = DescentState(len(classifier.domains), sources, max_rate)
    baseline = _expected_totals(members, descent)
    by_facet = np.split(baseline, [descent.n_domains])
    budget = by_facet[0].sum() if total_tokens is None else total_tokens
    shares = [
        _target_shares(*facet, totals)
        for facet, totals in zip(facets.values(), by_facet)
    ]
    target = budget * np.concatenate(shares)

    n_facets = 2 if source_column else 1
    max_tol = TOLERANCE * max(float(budget), 1)
    reference_totals = np.maximum(np.where(target > 0, target, baseline), 1)
    tolerance = np.minimum(FLATTENED_TOLERANCE * reference_totals, max_tol)
    progress = FitProgress(
        target, np.maximum(baseline, 1) * n_facets, tolerance, baseline, baseline
    )
    if source_df is not None:
        source_df = _with_flattened_targets(source_df, float(budget), n_facets, max_tol)

    descent, progress, source_df = _run_gradient_descent(
        members, descent, progress, source_df
    )
    keys = [(facet, name) for facet, (names, _) in facets.items() for name in names]
    _warn_missed_targets(keys, progress, source_df)
    keyed_totals = (
        dict(zip(keys, tokens.tolist())) for tokens in (target, progress.expected)
    )
    return Mixture(classifier, source, members, descent, *keyed_totals, source_df)


def mixture_rates(mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return ``members`` with their most likely ``domain``, sampling ``rate`` and ``copies``.

    Ties resolve to the first domain. ``copies`` is the rate after stochastic rounding, based on a
    hash of the id and the seed.
    """
    domains = mixture.classifier.domains
    descent = mixture.descent

    @F.arrow_udf("double")
    def rate_udf(posteriors: pa.Array, sources: pa.Array) -> pa.Array:
        return pa.array(descent.rates(as_matrix(posteriors, len(domains)), sources))

    argmax = F.array_position("posterior", F.array_max("posterior")).cast("int")
    members, sources = _with_source_adjustments(mixture.members, mixture.source_table)
    rates_df = members.withColumns(
        {
            "domain": F.element_at(F.lit(domains), argmax),
            "rate": rate_udf("posterior", sources),
        }
    )
    return rates_df.drop("pushes").withColumn(
        "copies", _sample_copy_count(F.col("rate"), seed)
    )


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Repeat each row by its ``mixture_rates`` copy count, numbered from 0 in ``copy_no``.

    An existing ``copy_no`` is replaced and rows with a null id are dropped. Null and empty texts
    use the domain priors. Rates are recomputed from the texts, which is cheaper than a join.
    """
    classifier = mixture.classifier
    descent = mixture.descent

    @F.arrow_udf("double")
    def rate_udf(texts: pa.Array, sources: pa.Array) -> pa.Array:
        return pa.array(descent.rates(classifier.posteriors(texts), sources))

    rows = docs.drop("copy_no").filter(F.col("doc_id").isNotNull())
    rows = rows.select(F.struct("*").alias("row"), mixture.source.alias("source"))
    rows, sources = _with_source_adjustments(rows, mixture.source_table)
    if mixture.source_table is not None:
        null_source = mixture.source_table.filter("source IS NULL").first()
        default_adjustments = (
            null_source.pushes if null_source else [0.0] * len(descent.steps)
        )
        sources = F.coalesce(sources, F.lit(default_adjustments))
    n_copies = _sample_copy_count(rate_udf(text_or_empty(), sources), seed)
    counts_df = rows.select("*", "row.doc_id", "row.text").select(
        "row", n_copies.alias("n")
    )
    exploded_df = counts_df.select(
        "row", F.posexplode(F.array_repeat(F.lit(0), F.col("n")))
    )
    return exploded_df.select("row.*", F.col("pos").alias("copy_no"))


def _compute_member_stats(texts: DataFrame, classifier: DomainClassifier) -> DataFrame:
    def compute_stats(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "source": batch["source"],
                    "n_tokens": np.diff(split_words(batch["text"])[0]),
                    "posterior": as_lists(classifier.posteriors(batch["text"])),
                }
            )

    schema = "doc_id long, source string, n_tokens long, posterior array<double>"
    return materialize(map_batches(texts, compute_stats, schema))


def _with_flattened_targets(
    source_df: DataFrame, budget: float, n_facets: int, max_tol: float
) -> DataFrame:
    """Initialize the source table with flattened targets and the other ``FitProgress`` columns."""
    baseline = F.col("expected")
    weight = baseline**FLATTENING_EXPONENT
    target = budget * weight / (source_df.agg(F.sum(weight)).first()[0] or 1)
    return source_df.withColumns(
        {
            "target": target,
            "scale": F.greatest(baseline, F.lit(1)) * n_facets,
            "tolerance": F.least(
                FLATTENED_TOLERANCE * F.greatest(target, F.lit(1)), F.lit(max_tol)
            ),
            "before": baseline,
            "pushes": F.array().cast("array<double>"),
        }
    )


def _with_source_adjustments(
    rows: DataFrame, source_df: DataFrame | None
) -> tuple[DataFrame, Column]:
    """Join per-source adjustments onto ``rows`` if there is a source table.

    Return the rows and the column to pass to ``DescentState.rates`` as ``sources``.
    """
    if source_df is None:
        return rows, F.col("source")
    row_bytes = 32 + F.coalesce(F.octet_length("name"), F.lit(0)) + 8 * F.size("pushes")
    lookup_df = prepare_join_side(
        source_df.selectExpr("source AS name", "pushes"), row_bytes
    )
    return rows.join(lookup_df, F.expr("source <=> name"), "left").drop("name"), F.col(
        "pushes"
    )


def _target_shares(
    names: Sequence, weights: Weights | None, baseline: np.ndarray
) -> np.ndarray:
    if weights is None:
        raw_weights = baseline**FLATTENING_EXPONENT
    elif (
        set(weights) <= set(names)
        and any(weights.values())
        and min(weights.values()) >= 0
    ):
        raw_weights = np.array([weights.get(name, 0) for name in names])
    else:
        raise ValueError(f"weights must be for {names}, not negative and not all zero")
    return raw_weights / (raw_weights.sum() or 1)


def _run_gradient_descent(
    members: DataFrame,
    descent: DescentState,
    progress: FitProgress,
    source_df: DataFrame | None,
) -> tuple[DescentState, FitProgress, DataFrame | None]:
    """Iterate until the totals in ``progress`` and ``source_df`` meet their targets or stall."""
    steps_since_restart = 0
    while True:
        momentum = steps_since_restart / (steps_since_restart + 3)
        descent = descent._replace(
            steps=[*descent.steps, GradientStep(momentum, progress.push(momentum))]
        )
        if source_df is None:
            totals = _expected_totals(members, descent)
            source_metrics = 0
        else:
            source_df, totals, source_metrics = _update_source_table(
                members, descent, source_df
            )
        progress = progress._replace(before=progress.expected, expected=totals)
        n_missed, n_changed, loss_delta = (
            np.sum(progress.signs(), axis=1) + source_metrics
        )
        # Totals also stall when momentum reverses, so only a zero-momentum stall ends the fit.
        if not n_missed or not (n_changed or momentum):
            return descent, progress, source_df
        steps_since_restart = (
            0 if loss_delta > 0 or not n_changed else steps_since_restart + 1
        )


def _update_source_table(
    members: DataFrame, descent: DescentState, source_df: DataFrame
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Apply the latest step. Return the table, domain totals and summed convergence metrics."""

    @F.arrow_udf("double")
    def rate_udf(posteriors: pa.Array, adjustments: pa.Array) -> pa.Array:
        return pa.array(
            descent.rates(as_matrix(posteriors, descent.n_domains), adjustments)
        )

    def sum_each(columns: Iterable[Column]) -> Column:
        return F.array(*(F.sum(column.cast("double")) for column in columns))

    progress = _table_progress()
    domains = range(descent.n_domains)
    adjustments = F.array_append("pushes", progress.push(descent.steps[-1].momentum))
    adjusted_df = source_df.withColumns(
        {"pushes": adjustments, "before": progress.expected}
    )
    rows, sources = _with_source_adjustments(members, adjusted_df)
    tokens_df = rows.withColumn(
        "tokens", rate_udf("posterior", sources) * F.col("n_tokens")
    )
    totals_df = tokens_df.groupBy(F.col("source").alias("name")).agg(
        F.sum("tokens").alias("expected"),
        sum_each(F.col("tokens") * F.col("posterior")[i] for i in domains).alias(
            "by_domain"
        ),
    )
    joined_df = adjusted_df.drop("expected", "by_domain").join(
        totals_df, F.expr("source <=> name")
    )
    source_df = materialize(joined_df.drop("name"))
    summary = source_df.agg(
        sum_each(F.col("by_domain")[i] for i in domains), sum_each(progress.signs())
    )
    return source_df, *map(np.array, summary.first())


def _table_progress() -> FitProgress:
    return FitProgress(*map(F.col, FitProgress._fields))


def _warn_missed_targets(
    keys: Sequence[tuple], progress: FitProgress, source_df: DataFrame | None
) -> None:
    missed_indices = np.flatnonzero(progress.missed())
    misses = [
        (*keys[i], progress.target[i], progress.expected[i]) for i in missed_indices
    ]
    n_missed = len(misses)
    if source_df is not None:
        missed_df = source_df.filter(_table_progress().missed())
        sorted_df = missed_df.orderBy(F.expr("abs(target - expected)").desc(), "source")
        n_missed += missed_df.count()
        misses += [
            ("source", r.source, r.target, r.expected)
            for r in sorted_df.take(MAX_REPORTED_GAPS)
        ]
    if n_missed:
        misses.sort(key=lambda miss: -abs(miss[2] - miss[3]))
        details = "; ".join(
            f"{facet} {name!r}: target {target:.1f}, expected {expected:.1f}"
            for facet, name, target, expected in misses[:MAX_REPORTED_GAPS]
        )
        message = f"the mixture misses {n_missed} of its targets; the widest gaps in tokens: {details}"
        warnings.warn(message, MissedTargetsWarning, stacklevel=3)


def _expected_totals(members: DataFrame, descent: DescentState) -> np.ndarray:
    """Compute expected token totals in one shuffle-free stage, with one partial sum per core."""
    zeros = np.zeros(descent.n_domains + len(descent.sources))

    def sum_partition(batches: Batches) -> Batches:
        yield pa.record_batch({"totals": [sum(map(descent.totals, batches), zeros)]})

    coalesced = members.drop("doc_id").coalesce(
        members.sparkSession.sparkContext.defaultParallelism
    )
    partial_sums = map_batches(coalesced, sum_partition, "totals array<double>")
    return sum((row.totals for row in partial_sums.collect()), zeros)


def _sample_copy_count(rate: Column, seed: int) -> Column:
    doc_hash = F.pmod(
        F.xxhash64(F.lit(f"mixing {seed}"), F.col("doc_id").cast("long")), 1 << 40
    )
    return F.floor(rate + doc_hash / (1 << 40)).cast("int")
