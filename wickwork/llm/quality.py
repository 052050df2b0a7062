"""Classify documents with co-training, following Blum and Mitchell (1998).

One logistic model uses a document's content and another uses its metadata. In each round (exchange),
both score all unlabelled documents, and a sample of each model's confident predictions becomes
pseudo-labels for the other. Finally, cross-validation on the labelled documents calibrates the two
models and learns their ensemble weights, so no labels are held out from the final models.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    inline,
    lit,
    log,
    make_valid_utf8,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from wickwork.llm.documents import (
    DOCUMENT_KEY_DDL,
    join_on_document_key,
    document_key,
    unpack_row,
)
from wickwork.llm.quality_views import (
    METADATA_COLUMNS,
    build_content_features,
    build_metadata_features,
    pack_rows,
    extract_terms,
    unpack_rows,
)
from wickwork.llm.words import (
    split_normalized_words,
    build_shingle_sets,
    split_batches,
    to_lists,
)
from wickwork.session import ScratchDirectory, materialize, release_memory

MAX_TERMS = 256

_STUDENT_VIEW_BY_TEACHER = {"content": "metadata", "metadata": "content"}
_NUM_FOLDS = 4
_MIN_TERM_LLR = 12.0
_PSEUDO_LABEL_WEIGHT = 0.25
_BATCH_ROWS = 1_024


class _LogisticModel(NamedTuple):
    """Logistic model that clips features to the training range so noisy weights cannot dominate on outliers."""

    weights: np.ndarray
    bias: float
    lowest: np.ndarray
    highest: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features.clip(self.lowest, self.highest) @ self.weights + self.bias

    def chance(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(features))


class _MultiViewClassifier(NamedTuple):
    """Calibrated per-view models for one target, and the model that combines their log-odds."""

    views: dict[str, _LogisticModel]
    combined: _LogisticModel


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    max_labelled: int = 20_000,
    exchanges: int = 3,
    examples_per_exchange: int = 1_000,
    min_confidence: float = 0.98,
    max_terms: int | None = MAX_TERMS,
) -> DataFrame:
    """Predict each row's probability that each target is 1, as ``<label>_score`` and per-view ``<label>_by_<view>``.

    ``docs`` needs ``source``, ``lang`` and ``n_chars`` in addition to id and text. ``labels`` needs
    ``doc_id`` and a 0/1 column per target. The models are fitted on a hash sample of at most
    ``max_labelled`` labelled documents, with near-duplicates removed, plus up to
    ``examples_per_exchange`` pseudo-labels per model and exchange, capped at a quarter of the
    labelled example count. Pseudo-labels are sampled from the whole corpus.

    Each target's content model uses its own ``max_terms`` most informative words and stems; stems
    that are redundant with a selected word do not count towards the limit. ``None`` uses all terms
    that pass the likelihood-ratio test. Training memory grows with the number of terms, and training
    time grows quadratically.

    Null text is treated as empty and null metadata as a separate value. There is no limit on text
    length. Null labels and labels with no matching document are ignored, and conflicting labels are
    averaged. A target with no usable labels scores 0.5. Duplicate rows get the same scores, empty
    input gives an empty result, and other columns are ignored.
    """
    keyed_docs = docs.select(
        document_key(),
        _metadata_key(),
        make_valid_utf8("text").alias("text"),
        *METADATA_COLUMNS,
    )
    with ScratchDirectory(docs.sparkSession, "co-training") as scratch:
        examples = scratch.store(
            _sample_labelled_documents(
                keyed_docs, labels, targets, max_labelled, scratch
            )
        )
        terms = {
            target: _select_informative_terms(examples, index, max_terms)
            for index, target in enumerate(targets)
        }
        features_df = scratch.store(_extract_view_features(keyed_docs, terms))
        example_labels = broadcast(examples.drop("terms", "forms"))
        labelled = features_df.join(
            example_labels, ["identity", "metadata_key"]
        ).dropDuplicates(["lot"])
        unlabelled = features_df.join(example_labels, "identity", "left_anti")

        example_count = examples.count()
        training_sets = _build_initial_training_sets(labelled, targets, example_count)
        max_pseudo_labels = min(examples_per_exchange, example_count // 4)
        models = {
            key: _fit_training_sets(training_data)
            for key, training_data in training_sets.items()
        }
        for iteration in range(exchanges if models and max_pseudo_labels else 0):
            for key, training_data in _sample_pseudo_labels(
                unlabelled, models, min_confidence, max_pseudo_labels, iteration
            ):
                training_sets[key].append(training_data)
            models = {
                key: _fit_training_sets(training_data)
                for key, training_data in training_sets.items()
            }

        classifiers = {
            target: _calibrate(target, models, training_sets)
            for target in {target for target, _ in models}
        }
        training_sets.clear()
        release_memory()
        return materialize(
            _score_documents(features_df, targets, classifiers), "scores"
        )


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_terms: int | None = MAX_TERMS
) -> DataFrame:
    """Run :func:`score_documents` for ``quality`` and ``toxic``; ``keep`` flags rows unlikely to be poor or toxic."""
    scores = score_documents(docs, labels, ["quality", "toxic"], max_terms=max_terms)
    return scores.withColumn(
        "keep", (col("quality_score") >= 0.5) & (col("toxic_score") <= 0.5)
    )


def drop_rejected(docs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` rejected in ``predictions`` from :func:`classify_quality`, preserving all columns."""
    rejected = predictions.where(~col("keep")).select("identity", "metadata_key")
    return unpack_row(
        join_on_document_key(docs, rejected, "left_anti", metadata_key=_metadata_key())
    )


def _metadata_key() -> Column:
    return xxhash64(to_json(struct(*METADATA_COLUMNS))).alias("metadata_key")


def _sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    max_labelled: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Sample up to ``max_labelled`` documents with labels (``truths``), ``terms``, ``forms`` and a unique ``lot`` hash."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_normalized_words(batch["text"])
            min_max_shingles = [
                shingles[[0, -1]] if len(shingles) else np.zeros(2, np.int64)
                for shingles in build_shingle_sets(words, 5)
            ]
            terms, forms = map(to_lists, extract_terms(words))
            batch = (
                batch.drop_columns("text")
                .append_column("terms", terms)
                .append_column("forms", forms)
            )
            yield batch.append_column("extremes", to_lists(min_max_shingles))

    mean_labels = F.array(
        *(avg(when(col(name).isin(0, 1), col(name).cast("double"))) for name in targets)
    )
    sample = (
        labels.groupBy("doc_id")
        .agg(mean_labels.alias("truths"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labelled)
    )
    sampled_docs = docs.withColumn("doc_id", col("identity.doc_id")).join(
        broadcast(sample), "doc_id"
    )
    array_fields = "truths array<double>, terms array<long>, forms array<long>, extremes array<long>"
    schema = f"{DOCUMENT_KEY_DDL}, metadata_key long, {array_fields}"
    examples = sampled_docs.select(
        "identity", "metadata_key", "truths", "text"
    ).mapInArrow(tokenize_batches, schema)
    examples = scratch.store(
        examples.withColumn("lot", xxhash64("identity", "metadata_key"))
    )

    # Deduplicate on the min and max shingle hashes, as near-duplicates usually share at least one. A large
    # cluster of them would make all its words look informative and leak across cross-validation folds.
    deduped = examples.select("lot", "extremes")
    for shingle_index in (0, 1):
        row_number = F.row_number().over(
            Window.partitionBy(col("extremes")[shingle_index]).orderBy("lot")
        )
        deduped = deduped.withColumn("place", row_number).where(col("place") == 1)
    examples = examples.join(
        broadcast(deduped.select("lot").orderBy("lot").limit(max_labelled)), "lot"
    )
    return examples.dropDuplicates(["lot"]).drop("extremes")


def _select_informative_terms(
    examples: DataFrame, target_index: int, max_terms: int | None
) -> list[int]:
    """Select the most informative words and stems for the target at ``target_index``, by log-likelihood ratio."""

    def log_likelihood(positives: Column, total: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / total)).otherwise(0.0)
            for count in (positives, total - positives)
        )

    labelled = examples.withColumn("truth", col("truths")[target_index]).dropna(
        subset="truth"
    )
    positives = coalesce(F.sum("truth"), lit(0.0))
    total = F.count("*")
    global_positives, global_total = map(lit, labelled.agg(positives, total).first())
    split_log_likelihood = log_likelihood(positives, total) + log_likelihood(
        global_positives - positives, global_total - total
    )
    llr = (
        2 * (split_log_likelihood - log_likelihood(global_positives, global_total))
    ).alias("evidence")
    # Group each word with the stems that are unique to it in the examples, so only one of them is selected.
    group_key = (
        when(F.min("forms") == F.max("forms"), F.min("forms"))
        .otherwise(col("term"))
        .alias("family")
    )
    terms = labelled.select(
        "lot", "truth", inline(arrays_zip("terms", "forms")).alias("term", "forms")
    )
    terms = (
        terms.groupBy("term")
        .agg(llr, group_key)
        .where(col("evidence") >= _MIN_TERM_LLR)
    )
    word_first_window = Window.partitionBy("family").orderBy(
        col("term") != col("family"), desc("evidence"), "term"
    )
    top_terms = terms.withColumn("place", F.row_number().over(word_first_window)).where(
        col("place") == 1
    )
    top_terms = top_terms.orderBy(desc("evidence"), "term")
    return [
        row.term
        for row in (
            top_terms.collect() if max_terms is None else top_terms.take(max_terms)
        )
    ]


def _feature_column_name(target: str, view: str) -> str:
    """Return the name of a model's feature column. All targets share the metadata column."""
    return f"content_{target}" if view == "content" else view


def _extract_view_features(
    docs: DataFrame, terms_by_target: dict[str, list[int]]
) -> DataFrame:
    feature_cols = [
        *(_feature_column_name(target, "content") for target in terms_by_target),
        "metadata",
    ]

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabularies = [
            pd.Index(terms, dtype=np.int64) for terms in terms_by_target.values()
        ]
        for batch in split_batches(batches):
            output = batch.select(["identity", "metadata_key"])
            for name, features in zip(
                feature_cols,
                [
                    *build_content_features(batch["text"], vocabularies),
                    build_metadata_features(batch),
                ],
            ):
                output = output.append_column(name, pack_rows(features))
            yield output

    return docs.mapInArrow(
        featurize_batches,
        ", ".join(
            [
                DOCUMENT_KEY_DDL,
                "metadata_key long",
                *(f"`{n}` binary" for n in feature_cols),
            ]
        ),
    )


# A tuple of (features, labels, sample weights).
_TrainingSet = tuple[np.ndarray, np.ndarray, np.ndarray]


def _build_initial_training_sets(
    labelled: DataFrame, targets: Sequence[str], max_rows: int
) -> dict[tuple[str, str], list[_TrainingSet]]:
    """Build one training set per target and view from all labelled examples, sorted by the ``lot`` hash."""
    feature_cols = sorted(
        {
            _feature_column_name(target, view)
            for target in targets
            for view in _STUDENT_VIEW_BY_TEACHER
        }
    )
    (features, labels), training_sets = (
        _collect_labelled_examples(labelled, feature_cols, max_rows),
        {},
    )
    for target, target_labels in zip(targets, labels.T):
        has_label = ~np.isnan(target_labels)
        # Slicing avoids a copy, so fully labelled targets share their feature arrays.
        rows = slice(None) if has_label.all() else has_label
        if has_label.any():
            for view in _STUDENT_VIEW_BY_TEACHER:
                training_sets[target, view] = [
                    (
                        features[_feature_column_name(target, view)][rows],
                        target_labels[rows],
                        np.ones(has_label.sum()),
                    )
                ]
    return training_sets


def _collect_labelled_examples(
    labelled: DataFrame, feature_cols: list[str], max_rows: int
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Collect a matrix per feature column and the label matrix, with rows sorted by the ``lot`` hash.

    Small partitions are streamed into preallocated arrays, so neither Spark nor Arrow holds a full copy.
    """
    partitioned = labelled.select("lot", "truths", *feature_cols).repartition(
        max(1, math.ceil(max_rows / _BATCH_ROWS))
    )
    sort_keys, labels, features = [], [], {}
    for index, row in enumerate(partitioned.toLocalIterator()):
        if not features:
            features = {
                name: np.empty((max_rows, len(row[name]) // 4), np.float32)
                for name in feature_cols
            }
        for name in feature_cols:
            features[name][index] = np.frombuffer(row[name], np.float32)
        sort_keys.append(row.lot)
        labels.append(row.truths)
    order = np.argsort(sort_keys)
    return {name: features.pop(name)[order] for name in list(features)}, np.array(
        labels, float
    )[order]


def _unpack_views(
    batch: pa.RecordBatch, keys: list[tuple[str, str]]
) -> dict[tuple[str, str], np.ndarray]:
    """Return the feature matrix for each (target, view) pair in ``keys``."""
    features = {
        name: unpack_rows(batch[name])
        for name in {_feature_column_name(*key) for key in keys}
    }
    return {key: features[_feature_column_name(*key)] for key in keys}


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_training_sets(training_sets: list[_TrainingSet]) -> _LogisticModel:
    return _fit_logistic_regression(*map(np.concatenate, zip(*training_sets)))


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    l2_penalty: float = 0.1,
) -> _LogisticModel:
    """Fit ridge logistic regression by damped Newton steps. Features with a max of 1, such as flags, are not rescaled."""
    mean = features.mean(axis=0, dtype=float)
    scale = np.array(
        [1.0 if column.max() == 1 else max(column.std(), 0.01) for column in features.T]
    )
    # Unlike the @ operator, einsum multiplies this matrix by float64 values without making a float64 copy.
    design = np.ones((len(features), len(mean) + 1), np.float32)
    np.subtract(features, mean, out=design[:, :-1])
    design[:, :-1] /= scale

    def loss(coefficients: np.ndarray) -> float:
        log_odds = np.einsum("ij,j", design, coefficients)
        return (
            weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + l2_penalty / 2 * coefficients @ coefficients
        )

    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        probs = _sigmoid(np.einsum("ij,j", design, coefficients))
        gradient = (
            np.einsum("ij,i", design, weights * (probs - labels))
            + l2_penalty * coefficients
        )
        row_scale = np.sqrt(weights * probs * (1 - probs))[:, None]
        hessian = l2_penalty * np.eye(len(coefficients))
        for start in range(0, len(design), _BATCH_ROWS):
            weighted = (
                design[start : start + _BATCH_ROWS]
                * row_scale[start : start + _BATCH_ROWS]
            )
            hessian += weighted.T @ weighted
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-3:
            break
        current_loss = loss(coefficients)
        while loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
    slopes = coefficients[:-1] / scale
    return _LogisticModel(
        slopes,
        coefficients[-1] - slopes @ mean,
        features.min(axis=0),
        features.max(axis=0),
    )


def _sample_pseudo_labels(
    unlabelled: DataFrame,
    models: dict[tuple[str, str], _LogisticModel],
    min_confidence: float,
    max_pseudo_labels: int,
    iteration: int,
) -> Iterator[tuple[tuple[str, str], _TrainingSet]]:
    """For each model, yield a uniform sample of the documents that the other view's model labels confidently.

    Documents on which both models are confident but disagree are excluded.
    """
    teacher_keys = list(models)
    feature_cols = sorted({_feature_column_name(*key) for key in teacher_keys})

    def add_pseudo_labels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = _unpack_views(batch, teacher_keys)
            probs = {key: model.chance(features[key]) for key, model in models.items()}
            for index, (target, view) in enumerate(teacher_keys):
                prediction = probs[target, view].round()
                teacher_confidence, student_confidence = (
                    1 - np.abs(probs[target, v] - prediction)
                    for v in (view, _STUDENT_VIEW_BY_TEACHER[view])
                )
                is_excluded = (teacher_confidence < min_confidence) | (
                    1 - student_confidence >= min_confidence
                )
                batch = batch.append_column(
                    f"label_{index}", pa.array(prediction, mask=is_excluded)
                )
            yield batch

    label_cols = [f"label_{index}" for index in range(len(teacher_keys))]
    sample_key = pmod(xxhash64("identity", lit(iteration)), lit(1 << 52)) / (1 << 52)
    schema = ", ".join(
        [
            "lot double",
            *(f"`{name}` binary" for name in feature_cols),
            *(f"{name} double" for name in label_cols),
        ]
    )
    candidates = unlabelled.select(sample_key.alias("lot"), *feature_cols)
    confident_counts = (
        candidates.mapInArrow(add_pseudo_labels, schema)
        .agg(*map(F.count, label_cols))
        .first()
    )
    rates = [max_pseudo_labels / count if count else 0.0 for count in confident_counts]
    sampled_flags = F.array(
        *(
            col(name).isNotNull() & (col("lot") < rate)
            for name, rate in zip(label_cols, rates)
        )
    )
    table = (
        candidates.where(col("lot") < max(rates))
        .mapInArrow(add_pseudo_labels, schema)
        .where(array_contains(sampled_flags, True))
    )
    table = (
        table.distinct()
        .toArrow()
        .sort_by([("lot", "ascending"), ("metadata", "ascending")])
    )
    for (target, view), name in zip(teacher_keys, label_cols):
        student_view = _STUDENT_VIEW_BY_TEACHER[view]
        sample = table.filter(table[name].is_valid())[:max_pseudo_labels]
        if len(sample):
            weights = np.full(len(sample), _PSEUDO_LABEL_WEIGHT)
            yield (target, student_view), (
                unpack_rows(sample[_feature_column_name(target, student_view)]),
                sample[name].to_numpy(),
                weights,
            )


def _predict_out_of_fold(training_sets: list[_TrainingSet]) -> np.ndarray:
    """Return the out-of-fold log-odds of each labelled example."""
    labelled, *pseudo_labelled = training_sets
    features = labelled[0]
    folds = np.arange(len(features)) % _NUM_FOLDS
    log_odds = np.zeros(len(features))
    for fold in np.unique(folds) if len(features) > 1 else []:
        train_split = tuple(array[folds != fold] for array in labelled)
        log_odds[folds == fold] = _fit_training_sets(
            [train_split, *pseudo_labelled]
        ).log_odds(features[folds == fold])
    return log_odds


def _calibrate(
    target: str,
    models: dict[tuple[str, str], _LogisticModel],
    training_sets: dict[tuple[str, str], list[_TrainingSet]],
) -> _MultiViewClassifier:
    """Calibrate each view with Platt scaling on out-of-fold scores, then stack a logistic model on both."""
    view_models, oof_log_odds = {}, []
    for view in _STUDENT_VIEW_BY_TEACHER:
        model, (_, labels, weights) = (
            models[target, view],
            training_sets[target, view][0],
        )
        log_odds = _predict_out_of_fold(training_sets[target, view])
        (slope,), intercept, *_ = _fit_logistic_regression(
            log_odds[:, None], labels, weights
        )
        view_models[view] = model._replace(
            weights=slope * model.weights, bias=slope * model.bias + intercept
        )
        oof_log_odds.append(slope * log_odds + intercept)
    positives = labels.sum()
    negatives = (1 - labels).sum()
    smoothed_labels = labels * (positives + 1) / (positives + 2) + (1 - labels) / (
        negatives + 2
    )
    return _MultiViewClassifier(
        view_models,
        _fit_logistic_regression(
            _clip_log_odds(oof_log_odds), smoothed_labels, weights
        ),
    )


def _clip_log_odds(log_odds: list[np.ndarray]) -> np.ndarray:
    """Stack and clip the per-view log-odds so that neither view can dominate by extrapolating."""
    return np.column_stack(log_odds).clip(-4, 4)


def _score_documents(
    features_df: DataFrame,
    targets: Sequence[str],
    classifiers: dict[str, _MultiViewClassifier],
) -> DataFrame:
    score_cols = {
        target: [
            f"{target}_score",
            *(f"{target}_by_{view}" for view in _STUDENT_VIEW_BY_TEACHER),
        ]
        for target in targets
    }

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            columns = {name: batch[name] for name in ("identity", "metadata_key")}
            features = _unpack_views(
                batch,
                [
                    (target, view)
                    for target in classifiers
                    for view in _STUDENT_VIEW_BY_TEACHER
                ],
            )
            for target in targets:
                probs = np.full((len(score_cols[target]), len(batch)), 0.5)
                if classifier := classifiers.get(target):
                    log_odds = [
                        model.log_odds(features[target, view])
                        for view, model in classifier.views.items()
                    ]
                    probs[0] = classifier.combined.chance(_clip_log_odds(log_odds))
                    probs[1:] = [
                        model.chance(features[target, view])
                        for view, model in classifier.views.items()
                    ]
                columns.update(zip(score_cols[target], probs))
            yield pa.record_batch(columns)

    score_fields = ", ".join(
        f"`{name}` double" for target in targets for name in score_cols[target]
    )
    return features_df.mapInArrow(
        score_batches, f"{DOCUMENT_KEY_DDL}, metadata_key long, {score_fields}"
    ).select("identity.doc_id", "*")
