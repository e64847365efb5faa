"""Toxicity classifier with counterfactual logit pairing to reduce bias against identity terms.

The model is a sparse logistic regression on binary word and word-prefix features. Abusive text often mentions an
identity group, so a naive model would learn to flag every such mention. To counter this, each labelled sentence
with an identity term is paired with copies in which the term is swapped, and score differences within a pair are
penalised. See Garg et al., "Counterfactual fairness in text classification through robustness" (2019).

Weights are non-negative, so adding benign text cannot lower a score. Null or empty text gets the minimum score.
Each row is scored independently from its text, so scoring requires no shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.folders import materialize
from logtide.llm.logistic import fit_sparse_logistic, sigmoid
from logtide.llm.texts import select_id_and_text, map_last_column, apply_text_udf
from logtide.llm.words import HashSet, TokenizedTexts
from logtide.relational import bloom_prefilter

# Each entry is a group of grammatically interchangeable identity terms. Terms are only swapped within a group.
IDENTITY_TERMS = (
    "gay lesbian bisexual transgender queer straight male female black white asian latino african european american "
    "mexican chinese indian arab muslim jewish christian catholic hindu buddhist sikh atheist deaf blind elderly",
    "woman man girl boy immigrant refugee jew",
    "women men girls boys immigrants refugees gays lesbians asians africans europeans americans mexicans indians "
    "arabs muslims jews christians catholics hindus buddhists sikhs atheists",
)

THRESHOLD = 0.5

_PREFIX_LENGTHS = (4, 5, 6, 7)
_SWAPS_PER_MENTION = 3

# Matches up to 60 words without crossing a sentence or line boundary.
_SENTENCE = re.compile(r"\w+(?:[^\w.!?\n]+\w+){0,59}")


@dataclass(frozen=True)
class ToxicityModel:
    features: HashSet
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        rows, columns = _find_feature_occurrences(texts, self.features)
        return pa.array(
            sigmoid(self.bias + np.bincount(rows, self.weights[columns], len(texts)))
        )

    def score(self) -> Column:
        """Return a column with the probability that each row's ``text`` is toxic."""
        return apply_text_udf(self.scores, "double")


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 25_000,
    max_features: int = 8192,
    pairing_weight: float = 10.0,
    l1_penalty: float = 0.3,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Up to ``max_examples`` labelled documents are sampled by id hash. Spark selects the ``max_features`` most
    predictive features from their full texts, and only those features' presence is collected to the driver.
    ``pairing_weight`` is the total weight of one mention's swaps relative to one labelled document, and
    ``l1_penalty`` controls sparsity. Null labels are ignored, identical texts are deduplicated, and conflicting
    labels resolve to toxic. With no training examples, every text scores below the threshold.
    """
    examples = _sample_examples(select_id_and_text(docs), labels, max_examples)
    features = _select_features(examples, max_features)
    swapper = _IdentityTermSwapper(identity_terms, features)

    def featurize(texts: pa.Array) -> tuple[list, list]:
        return _feature_lists(texts, features), swapper.changes(texts)

    schema = "present array<int>, changes array<struct<lost: array<int>, gained: array<int>, pairs: long>>"
    featurized = materialize(map_last_column(examples, featurize, schema))
    labelled = featurized.groupBy("present").agg(
        F.avg("toxic").alias("target"), F.count("*").alias("weight")
    )
    paired = (
        featurized.select(F.inline("changes"))
        .groupBy("lost", "gained")
        .agg(F.sum("pairs").alias("weight"))
    )
    weights, bias = _fit_with_logit_pairing(
        labelled.toArrow(),
        paired.toArrow(),
        len(features.hashes),
        pairing_weight,
        l1_penalty,
    )
    return ToxicityModel(
        HashSet(features.hashes[weights > 0]), weights[weights > 0], bias
    )


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and toxicity ``score`` between 0 and 1."""
    return docs.select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return docs.filter(model.score() < threshold)


def _sample_examples(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).filter(F.col("toxic").isin(0, 1))
    labelled = (
        valid_labels.join(texts, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled = materialize(labelled.orderBy(F.xxhash64("doc_id")).limit(limit))
    examples = bloom_prefilter(texts, sampled, ["doc_id"]).join(sampled, "doc_id")
    return materialize(
        examples.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .select("toxic", "text")
    )


def _select_features(examples: DataFrame, limit: int) -> HashSet:
    """Select features overrepresented in toxic examples, using a length-adjusted likelihood-ratio test."""

    def extract_distinct_features(texts: pa.Array) -> list[list[np.ndarray]]:
        split_rows = np.arange(1, len(texts))
        hashes_by_type = [
            np.split(hashes, np.searchsorted(rows, split_rows))
            for rows, hashes in _features(TokenizedTexts(texts))
        ]
        return [
            [
                _deduplicate_sorted(np.concatenate(row_hashes)).view(np.int64)
                for row_hashes in zip(*hashes_by_type)
            ]
        ]

    exploded = map_last_column(
        examples, extract_distinct_features, "features array<long>"
    ).select("toxic", F.explode("features"))
    counts = materialize(
        exploded.groupBy("col").agg(
            F.sum("toxic").alias("toxic"), F.count("*").alias("holders")
        )
    )
    base_rate, num_candidates = counts.agg(
        F.sum("toxic") / F.sum("holders"), F.count("*")
    ).first()
    if not base_rate or base_rate == 1:
        return HashSet(np.zeros(0, np.uint64))

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return F.zeroifnull(
            2 * observed * F.log(observed / (F.col("holders") * expected_rate))
        )

    g_statistic = g_test_term(F.col("toxic"), base_rate) + g_test_term(
        F.col("holders") - F.col("toxic"), 1 - base_rate
    )
    # Correct for multiple comparisons: with more candidates, more features score highly by chance.
    significant = counts.filter(
        (F.col("toxic") > base_rate * F.col("holders"))
        & (g_statistic >= math.log(num_candidates))
    )
    return HashSet(
        significant.orderBy(F.desc(g_statistic), "col")
        .limit(limit)
        .toArrow()["col"]
        .to_numpy()
        .view(np.uint64)
    )


def _features(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield words.rows, words.hashes()
    for length in _PREFIX_LENGTHS:
        yield words.stems(length)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _find_feature_occurrences(
    texts: pa.Array, features: HashSet
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct, sorted (row index, feature index) pairs in ``texts`` as two parallel arrays."""
    num_features = max(len(features.hashes), 1)
    flat_indices = []
    for rows, hashes in _features(TokenizedTexts(texts)):
        matches, columns = features.find(hashes)
        flat_indices.append(rows[matches] * num_features + columns)
    return np.divmod(_deduplicate_sorted(np.concatenate(flat_indices)), num_features)


def _feature_lists(texts: pa.Array, features: HashSet) -> list[list[int]]:
    rows, columns = _find_feature_occurrences(texts, features)
    return [
        row_features.tolist()
        for row_features in np.split(
            columns, np.searchsorted(rows, np.arange(1, len(texts)))
        )
    ]


class _IdentityTermSwapper:
    """Swaps identity terms in sentences and reports the resulting feature changes."""

    def __init__(self, identity_terms: Sequence[str], features: HashSet):
        term_groups = [group.lower().split() for group in identity_terms]
        self._others = {
            term: [other for other in group if other != term]
            for group in term_groups
            for term in group
        }
        self._terms = HashSet(
            TokenizedTexts(pa.array([" ".join(self._others)])).hashes()
        )
        self._features = features

    def changes(self, texts: pa.Array) -> list[list[tuple]]:
        """Return, per text, the features ``lost`` and ``gained`` by each swap and the count of such ``pairs``."""
        words = TokenizedTexts(texts)
        changes = [[] for _ in range(len(texts))]
        for row in _deduplicate_sorted(
            words.rows[self._terms.find(words.hashes())[0]]
        ).tolist():
            change_counts: dict[tuple, int] = {}
            for sentence in _SENTENCE.findall(texts[row].as_py().lower()):
                for change in self._sentence_changes(sentence):
                    change_counts[change] = change_counts.get(change, 0) + 1
            changes[row] = [
                (list(lost), list(gained), num_pairs)
                for (lost, gained), num_pairs in change_counts.items()
            ]
        return changes

    def _sentence_changes(self, sentence: str) -> Iterator[tuple]:
        counterfactuals = [
            sentence[: word.start()]
            + substitutes[(crc32(sentence.encode()) + i) % len(substitutes)]
            + sentence[word.end() :]
            for word in re.finditer(r"[^\W_]+", sentence)
            if (substitutes := self._others.get(word[0]))
            for i in range(_SWAPS_PER_MENTION)
        ]
        if counterfactuals:
            original, *variants = map(
                set,
                _feature_lists(pa.array([sentence, *counterfactuals]), self._features),
            )
            for variant in (variant for variant in variants if variant != original):
                yield tuple(sorted(original - variant)), tuple(
                    sorted(variant - original)
                )


def _fit_with_logit_pairing(
    labelled: pa.Table,
    paired: pa.Table,
    features: int,
    pairing_weight: float,
    l1_penalty: float,
):
    """Fit the model with one extra row per counterfactual pair: its feature difference, with target 0.5 and no bias.

    The logistic loss of that row acts as a smooth absolute difference between the two sentences' logits.
    """
    entries = [
        (labelled["present"], 0, 1),
        (paired["lost"], len(labelled), 1),
        (paired["gained"], len(labelled), -1),
    ]
    rows = [
        pc.list_parent_indices(feature_lists.combine_chunks()).to_numpy() + offset
        for feature_lists, offset, _ in entries
    ]
    pair_weights = paired["weight"].to_numpy() * pairing_weight / _SWAPS_PER_MENTION
    return fit_sparse_logistic(
        rows=np.concatenate(rows),
        columns=np.concatenate(
            [
                pc.list_flatten(feature_lists).to_numpy()
                for feature_lists, _, _ in entries
            ]
        ),
        values=np.repeat(
            [float(sign) for _, _, sign in entries], [len(indices) for indices in rows]
        ),
        targets=np.append(labelled["target"].to_numpy(), np.full(len(paired), 0.5)),
        row_weights=np.append(labelled["weight"].to_numpy(), pair_weights),
        biased_rows=len(labelled),
        features=features,
        sparsity=l1_penalty,
    )
