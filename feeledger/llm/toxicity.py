"""Toxicity classification with a chain of linear models (Read et al., "Classifier Chains", 2009).

Categories are predicted in order, and each link (a binary classifier) takes the probabilities from
earlier links as additional features. Training uses out-of-fold probabilities, so later links learn
how reliable those features are on unseen text.

Each link uses binary term features (whole words and word prefixes) and a few style features. Spark
counts all terms in the labelled sample and selects the most predictive ones for each link, also
excluding the held-out fold. Only the selected features are fitted in NumPy.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeledger.llm.adam import Adam, sigmoid
from feeledger.llm.arrays import Ragged, to_struct_array, find
from feeledger.llm.corpus import readable, staged, with_computed_columns
from feeledger.llm.words import LETTER_OR_DIGIT, NOT_SPACE, Words

# Prefix lengths in bytes; None is the whole word. Prefixes generalise to unseen word forms.
_TERM_BYTES = (None, 4, 5, 6, 7, 8, 10)
_NUM_STYLE_FEATURES = 5

# Minimum z-score of a term's association with a category for the term to be selected.
_MIN_TERM_SCORE = 2.5
_STEPS, _RATE = 300, 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. ``max_examples`` caps the labelled sample, drawn by hashing ``doc_id``."""

    max_examples: int = 20_000
    folds: int = 4
    terms_per_link: int = 512
    sparsity: float = 0.3


@dataclass(frozen=True)
class Features:
    """Sparse term features as (row, term) index pairs, plus dense features for each text."""

    rows: np.ndarray
    terms: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: np.ndarray) -> "Features":
        """Extract features from full texts, given a sorted ``vocabulary`` of term hashes."""
        words = Words.of(pc.utf8_lower(texts), LETTER_OR_DIGIT)
        hashes = [words.hashes(size) for size in _TERM_BYTES]
        row_ids = hashes[0].rows
        matches = (find(vocabulary, terms.values) for terms in hashes)
        pairs = np.unique(
            np.concatenate([row_ids[hits] << 32 | terms for hits, terms in matches])
        )
        return cls(
            pairs >> 32,
            pairs & 0xFFFFFFFF,
            _compute_style_features(Ragged.of_bytes(texts), hashes[0]),
        )

    def with_input(self, probabilities: np.ndarray) -> "Features":
        """Append an earlier link's predicted probabilities as a dense feature."""
        return Features(
            self.rows, self.terms, np.column_stack([self.dense, probabilities])
        )


@dataclass(frozen=True)
class Link:
    """A logistic regression classifier for one category in the chain."""

    term_weights: np.ndarray
    dense_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Features,
        labels: np.ndarray,
        term_mask: np.ndarray,
        l1_reg: float,
    ) -> "Link":
        """Fit on rows with non-NaN labels, using only the terms selected by ``term_mask``.

        ``l1_reg`` is the L1 penalty on term weights. It zeroes out spuriously correlated terms,
        whose weights would otherwise accumulate in long texts.
        """
        is_labelled = ~np.isnan(labels)
        active = term_mask[features.terms] & is_labelled[features.rows]
        features = Features(
            features.rows[active], features.terms[active], features.dense
        )
        link = cls(np.zeros(len(term_mask)), np.zeros(features.dense.shape[1]))
        link.dense_weights[0] = np.log(
            (np.sum(labels == 1) + 0.01) / (np.sum(labels == 0) + 1)
        )
        initial_weights = link.dense_weights.copy()
        optimiser = Adam(
            {"terms": link.term_weights, "dense": link.dense_weights}, _RATE
        )
        for _ in range(_STEPS):
            errors = np.where(is_labelled, link.predict(features) - labels, 0)
            term_grad = (
                np.bincount(features.terms, errors[features.rows], len(term_mask))
                + l1_reg
            )
            dense_grad = errors @ features.dense + 0.1 * (
                link.dense_weights - initial_weights
            )
            optimiser.step({"terms": term_grad, "dense": dense_grad})
            np.maximum(link.term_weights, 0, out=link.term_weights)
        return link

    def predict(self, features: Features) -> np.ndarray:
        """Return the probability of the category for each text."""
        term_logits = np.bincount(
            features.rows, self.term_weights[features.terms], len(features.dense)
        )
        return sigmoid(term_logits + features.dense @ self.dense_weights)


@dataclass(frozen=True)
class ClassifierChain:
    """An ordered chain of classifiers, one per category, sharing a vocabulary of term hashes."""

    vocabulary: np.ndarray
    links: dict[str, Link]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``p_<category>`` probabilities for each text."""
        features = Features.of(texts, self.vocabulary)
        predictions = {}
        for category, link in self.links.items():
            predictions[f"p_{category}"] = link.predict(features)
            features = features.with_input(predictions[f"p_{category}"])
        return to_struct_array(**predictions)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Train a chain on the binary ``categories`` columns of ``labels``, joined on ``doc_id``.

    A null label is treated as missing for that category only. Identical texts are deduplicated,
    keeping the maximum of each label. Categories with no positives get probabilities near 0.
    """
    examples = staged(_sample_examples(docs, labels, categories, config))
    top_terms = _select_top_terms(examples, len(categories), config).toArrow()
    term_links, term_folds, terms = (column.to_numpy() for column in top_terms.columns)
    vocabulary, terms = np.unique(terms.view(np.uint64), return_inverse=True)
    features, folds, targets = _collect_training_data(
        examples, vocabulary, len(categories)
    )

    def fit_link(link_idx: int, holdout_fold: int) -> Link:
        term_mask = np.zeros(len(vocabulary), bool)
        term_mask[terms[(term_links == link_idx) & (term_folds == holdout_fold)]] = True
        train_labels = np.where(folds == holdout_fold, np.nan, targets[link_idx])
        return Link.fit(features, train_labels, term_mask, config.sparsity)

    links = {}
    for link_idx, category in enumerate(categories):
        links[category] = fit_link(link_idx, holdout_fold=config.folds)
        if category != categories[-1]:
            fold_predictions = np.stack(
                [
                    fit_link(link_idx, fold).predict(features)
                    for fold in range(config.folds)
                ]
            )
            features = features.with_input(
                fold_predictions[folds, np.arange(len(folds))]
            )
    return ClassifierChain(vocabulary, links)


def with_probabilities(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add ``p_<category>`` columns by scoring the full ``text``, treating null as empty.

    All rows are preserved, including duplicates, and existing columns with the same names are
    overwritten. Empty input produces an empty result.
    """
    schema = ", ".join(f"`p_{category}` double" for category in chain.links)
    return with_computed_columns(docs, chain.predict, schema, readable())


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    category: str = "toxic",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the original rows whose probability for ``category`` is below ``threshold``."""
    scored = with_probabilities(docs.select(F.struct("*").alias("row"), "text"), chain)
    return scored.filter(F.col(f"p_{category}") < threshold).select("row.*")


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
) -> DataFrame:
    """Sample up to ``max_examples`` distinct texts, with ``fold`` and ``label_<i>`` columns."""
    label_cols = [f"label_{i}" for i in range(len(categories))]
    sample = (
        labels.select(
            "doc_id", *(F.col(category).cast("double") for category in categories)
        )
        .toDF("doc_id", *label_cols)
        .dropna(how="all", subset=label_cols)
        .orderBy(F.xxhash64("doc_id"), *label_cols)
        .limit(config.max_examples)
    )
    max_labels = [F.max(name).alias(name) for name in label_cols]
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), *max_labels)
        .groupBy(readable())
        .agg(*max_labels)
        .withColumn("key", F.xxhash64("text"))
        .withColumn("fold", F.pmod("key", F.lit(config.folds)))
    )


def _distinct_terms(texts: pa.Array) -> pa.Array:
    words = Words.of(pc.utf8_lower(texts), LETTER_OR_DIGIT)
    hashes_by_text = zip(*(words.hashes(size) for size in _TERM_BYTES))
    terms = [
        np.unique(np.concatenate(hashes)).view(np.int64) for hashes in hashes_by_text
    ]
    return to_struct_array(terms=pa.array(terms, pa.list_(pa.int64())))


def _select_top_terms(
    examples: DataFrame, num_links: int, config: TrainingConfig
) -> DataFrame:
    """Select the top terms by z-score for each ``link`` and held-out fold (``left_out``).

    The last fold is empty, so holding it out selects terms from the full sample.
    """
    splits = [
        (link, fold) for link in range(num_links) for fold in range(config.folds + 1)
    ]
    label = "if(fold = {1}, NULL, label_{0})".format
    priors = examples.agg(
        *(F.expr(f"nvl(avg({label(*split)}), 0)") for split in splits)
    ).first()
    z_scores = (
        F.expr(
            f"({link} AS link, {fold} AS left_out, try_divide(sum({label(link, fold)} - {prior}D), "
            f"sqrt(count({label(link, fold)}) * {prior * (1 - prior)}D)) AS evidence)"
        )
        for (link, fold), prior in zip(splits, priors)
    )
    rank_window = Window.partitionBy("link", "left_out").orderBy(
        F.desc("evidence"), "term"
    )
    return (
        with_computed_columns(
            examples, _distinct_terms, "terms array<long>", F.col("text")
        )
        .withColumn("term", F.explode("terms"))
        .groupBy("term")
        .agg(F.array(*z_scores).alias("scores"))
        .select("term", F.inline("scores"))
        .filter(F.col("evidence") >= _MIN_TERM_SCORE)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= config.terms_per_link)
        .select("link", "left_out", "term")
    )


def _collect_training_data(
    examples: DataFrame, vocabulary: np.ndarray, num_links: int
) -> tuple[Features, np.ndarray, list[np.ndarray]]:
    """Collect the sample's features, folds and labels to the driver, without the raw text."""

    def featurize(texts: pa.Array) -> pa.Array:
        features = Features.of(texts, vocabulary)
        terms_per_text = np.bincount(features.rows, minlength=len(texts))
        return to_struct_array(
            terms=Ragged.of_lengths(
                features.terms.astype(np.int32), terms_per_text
            ).to_binary(),
            dense=[row.tobytes() for row in features.dense],
        )

    featurized = with_computed_columns(
        examples, featurize, "terms binary, dense binary", F.col("text")
    )
    table = featurized.drop("text").toArrow().sort_by("key")
    terms = Ragged.of_bytes(table["terms"].combine_chunks(), np.int32)
    dense = Ragged.of_bytes(table["dense"].combine_chunks(), np.float64).values
    labels = [table[f"label_{link}"].to_numpy() for link in range(num_links)]
    features = Features(
        terms.rows, terms.values, dense.reshape(-1, _NUM_STYLE_FEATURES)
    )
    return features, table["fold"].to_numpy(), labels


def _compute_style_features(texts: Ragged, words: Ragged) -> np.ndarray:
    """Return a bias term, scaled log word count, and uppercase, symbol and repeated-word ratios."""

    def ratio(mask: np.ndarray, ragged: Ragged) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), ragged.offsets)) / (
            ragged.lengths + 1
        )

    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    is_symbol = (NOT_SPACE & ~LETTER_OR_DIGIT).take(texts.values)
    is_repeat = np.append(False, words.values[1:] == words.values[:-1])
    is_repeat[words.offsets[:-1][words.lengths > 0]] = False
    ratios = [ratio(is_upper, texts), ratio(is_symbol, texts), ratio(is_repeat, words)]
    log_length = np.log1p(words.lengths) / 4 - 1.4
    return np.column_stack(
        [np.ones(len(texts)), log_length, *(4 * value for value in ratios)]
    )
