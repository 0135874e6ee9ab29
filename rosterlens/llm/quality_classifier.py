"""Document quality scoring with a linear-chain CRF that classifies each line as good or bad."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, posexplode

from rosterlens.functions.draws import DEFAULT_SEED, ticket
from rosterlens.llm import corpus
from rosterlens.llm.batches import to_list_array, with_computed_columns
from rosterlens.llm.chain_crf import ChainCrf
from rosterlens.llm.corpus import KEY
from rosterlens.llm.line_features import extract_line_features, design_matrix
from rosterlens.session import checkpoint

_LINES_PER_EXCERPT = 4
_LINES_PER_CHAIN = 32


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 60_000,
    seed: int = DEFAULT_SEED,
) -> ChainCrf:
    """Fit the line classifier on ``labels`` (``doc_id``, and ``label`` 1 for good or 0 for bad).

    Training uses a seeded sample of at most ``max_documents`` labelled documents. Each contributes
    at most an equal share of ``max_lines``, sampled as short excerpts from its full text, so a very
    long document neither dominates the sample nor is represented only by its first lines. Only the
    features of the sampled lines are collected to the driver.

    Lines inherit their document's label. Because labels are constant within a document, training
    sequences concatenate excerpts from different documents so the model can learn transitions
    between good and bad text. Emits a ``NotConvergedWarning`` if training does not converge.

    Null ids and labels other than 0 and 1 are ignored. Multiple labels for a document are resolved
    by majority vote, and ties are dropped. Null or blank text is treated as one empty line,
    duplicate rows count once, and other columns are ignored. With no valid labels, the model
    predicts 0.5 for every line.
    """
    votes = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    majority = (
        votes.groupBy("doc_id").agg(avg("label").alias("share")).filter("share != 0.5")
    )
    matched_labels = majority.join(documents.select("doc_id"), "doc_id", "left_semi")
    sample_key = ticket(col("doc_id"), seed, "quality sample").alias("ticket")
    sample = matched_labels.select(
        "doc_id", sample_key, (col("share") > 0.5).alias("good")
    )
    sample = checkpoint(sample.orderBy("ticket").limit(min(max_documents, max_lines)))
    sample_lines = partial(
        _sample_line_features, share=max_lines // max(sample.count(), 1)
    )

    texts = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    texts = texts.select(
        "ticket", "good", corpus.document_key(), corpus.text_bytes()
    ).distinct()
    features = with_computed_columns(
        texts, sample_lines, "lines array<array<float>>", ("text", "ticket")
    )
    lines = features.select(KEY, posexplode("lines").alias("at", "features"), "good")
    # Distinct texts can share an id and exceed max_lines. Order by position so the limit drops
    # trailing excerpts evenly across documents.
    collected = lines.orderBy("at", KEY).limit(max_lines).toArrow()
    return _fit_to_lines(
        collected.sort_by([(KEY, "ascending"), ("at", "ascending")]), seed
    )


def score_quality(documents: DataFrame, model: ChainCrf) -> DataFrame:
    """Score each document from 0 to 1 using only its text, in a single pass with no shuffle.

    Returns one row per input row with ``doc_id``, ``line_scores`` (the marginal probability that
    each non-blank line is good) and ``score``, their mean weighted by line length. Null or blank
    text is scored as one empty line. Ids may be null, duplicate rows get identical results, long
    texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select("doc_id", corpus.text_bytes())
    score_batch = partial(_score, model=model)
    return with_computed_columns(
        texts, score_batch, "score double, line_scores array<double>"
    )


def _sample_line_features(
    texts: list[bytes], tickets: list[int], share: int
) -> list[pa.Array]:
    """Return features for up to ``share`` lines per text, using ``tickets`` as sampling seeds."""
    lines = extract_line_features(texts)
    sampled_indices = []
    offsets = np.searchsorted(lines.owners, np.arange(1, len(texts)))
    for indices, seed in zip(
        np.split(np.arange(len(lines.owners)), offsets), tickets, strict=True
    ):
        if len(indices) > share:
            excerpt_ids = np.arange(len(indices)) // _LINES_PER_EXCERPT
            excerpt_ranks = np.random.default_rng(seed % 2**64).permutation(
                excerpt_ids[-1] + 1
            )
            indices = indices[
                np.argsort(excerpt_ranks[excerpt_ids], kind="stable")[:share]
            ]
        sampled_indices.append(indices)
    rows = np.concatenate(sampled_indices)
    return [
        to_list_array(
            pa.array(list(lines.features[rows])), lines.owners[rows], len(texts)
        )
    ]


def _fit_to_lines(lines: pa.Table, seed: int) -> ChainCrf:
    n_features = extract_line_features([b""]).features.shape[1]
    features = (
        lines["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    excerpt_ids = np.cumsum(lines["at"].to_numpy() % _LINES_PER_EXCERPT == 0)
    excerpt_ranks = np.random.default_rng(seed).permutation(len(excerpt_ids) + 1)
    order = np.argsort(excerpt_ranks[excerpt_ids], kind="stable")
    chain_ids = np.arange(len(order)) // _LINES_PER_CHAIN
    return ChainCrf.fit(
        design_matrix(features[order]), chain_ids, lines["good"].to_numpy()[order]
    )


def _score(texts: list[bytes], model: ChainCrf) -> tuple:
    lines = extract_line_features(texts)
    line_scores = model.marginals(design_matrix(lines.features), lines.owners)
    weights = np.maximum(lines.lengths, 1)
    scores = np.bincount(lines.owners, weights * line_scores) / np.bincount(
        lines.owners, weights
    )
    return np.clip(scores, 0, 1), to_list_array(line_scores, lines.owners, len(texts))
