"""A log-bilinear language model of words, and the log probability it gives whole texts.

The model predicts a word from the ``CONTEXT`` words before it.  The most
frequent words have vectors of their own, the more the longer the training texts
are: about half the square root of the number of their words.  All others are known
by their last two letters; within such an ending, a word's share is that of its
count in the training texts.

Words with similar vectors form classes.  A word's probability is that of its
class, normalised over all classes, times its own, normalised over the words of
the class, so a score costs two short matrix products however many words there are.

The vectors are fitted with noise-contrastive estimation on all training texts:
each task learns from its texts, and a Spark aggregation averages what the tasks
have learnt.  Counts of all training words are kept in a table: those of the most
frequent words travel with the code, all others are joined to the texts.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.staging import staged
from lakeledger.llm.text import HashedWords, rows_of, spaced_words

CONTEXT = 5
SIZE = 16
# Endings shared by all words without vectors of their own.
ENDINGS = 64
# Most frequent words whose counts are sent to all tasks (8 MB); those of all others are joined.
CARRIED_COUNTS = 1 << 18
# The texts are dealt into this many parts; what is learnt from one is averaged before the next.
ROUNDS = 2
# Short training texts are gone through several times, up to about this many words in all.
LEAST_LEARNT = 2_000_000
# Words handled at once when learning, and when scoring.
STEP_WORDS, SCORED_WORDS = 1024, 32_768
# Words held by a task that learns.
HELD_WORDS = 1_000_000
# Added to every word's count, so that unseen words have a probability.
UNSEEN = 0.1


class WordCodes(HashedWords):
    """64-bit codes of words whose lowest bits name the ending."""

    def __missing__(self, word: bytes) -> int:
        HashedWords.__missing__(self, word)
        ending = xxhash.xxh3_64_intdigest(word[-2:]) % ENDINGS
        value = self[word] = self.pop(word) // ENDINGS * ENDINGS + ending
        return value

    def of_text(self, text: str | None) -> np.ndarray:
        """The codes of a text's words and of its end."""
        return self.of([*spaced_words(text), b""])


def count_words(docs: DataFrame) -> DataFrame:
    """One row (code, n) per distinct word of all texts, their ends included."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, held, size = WordCodes(), [], 0

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["code", "n"])

        for (text,) in rows_of(batches):
            held.append(codes.of_text(text))
            size += len(held[-1])
            if size > 2_000_000:
                yield counted()
                held, size = [], 0
        if held:
            yield counted()

    return docs.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """The model's vectors, the counts it carries and the size of the training texts.

    Outputs are numbered: words with vectors of their own in order of their
    codes, then the endings; one more number stands for what is before a text.
    ``weights`` has a row for each number as a preceding word, for each output as
    a prediction, for each class, and for each place before the predicted word.
    A prediction's last column is its bias.
    """

    total: int
    distinct: int
    carried: np.ndarray  # codes, sorted
    carried_n: np.ndarray
    frequent: np.ndarray  # codes, sorted
    log_share: np.ndarray  # per ending, the log10 of what its words' counts are divided by
    share: np.ndarray  # per output, its share of all training words
    classes: np.ndarray  # per output, its class
    weights: np.ndarray

    @property
    def start(self) -> int:
        """The number that stands before a text's first word."""
        return len(self.share)

    @property
    def first_class(self) -> int:
        return 2 * self.start + 1

    def outputs(self, codes: np.ndarray) -> np.ndarray:
        """Each word's number: its own, or that of its ending."""
        endings = len(self.frequent) + (codes % np.uint64(ENDINGS)).astype(np.int64)
        if not len(self.frequent):
            return endings
        at = np.minimum(np.searchsorted(self.frequent, codes), len(self.frequent) - 1)
        return np.where(self.frequent[at] == codes, at, endings)

    def joined(self, texts: list[np.ndarray]) -> np.ndarray:
        """The outputs of several texts in one row, each text behind its start."""
        start = np.full(CONTEXT, self.start)
        return np.concatenate([part for text in texts for part in (start, text)])

    def predicted(self, numbers: np.ndarray) -> np.ndarray:
        """What stands before each number but the first ``CONTEXT`` ones predicts, with a 1 for the bias."""
        words, places = self.weights.take(numbers, axis=0), self.weights[-CONTEXT:]
        n = len(numbers) - CONTEXT
        found = sum(words[CONTEXT - 1 - i : CONTEXT - 1 - i + n] * places[i] for i in range(CONTEXT))
        found[:, -1] = 1
        return found

    def log_probabilities(self, numbers: np.ndarray) -> np.ndarray:
        """log10 of the probability of each number but the first ``CONTEXT`` ones; 0 for starts of texts."""
        found = np.zeros(len(numbers) - CONTEXT)
        of_classes = self.weights[self.first_class : -CONTEXT]
        members = np.split(np.argsort(self.classes, kind="stable"), np.cumsum(np.bincount(self.classes, minlength=len(of_classes)))[:-1])
        for begin in range(0, len(found), SCORED_WORDS):
            own = numbers[begin + CONTEXT : begin + CONTEXT + SCORED_WORDS]
            words = np.flatnonzero(own != self.start)
            predicted = self.predicted(numbers[begin : begin + CONTEXT + SCORED_WORDS])[words]
            own = own[words]
            classes = self.classes[own]
            order = np.argsort(classes, kind="stable")
            words, predicted, own, classes = words[order], predicted[order], own[order], classes[order]
            logs = _products(predicted, self.weights[self.start + 1 + own] + of_classes[classes])
            logs -= _log_sums(predicted, of_classes)
            edges = np.searchsorted(classes, np.arange(len(of_classes) + 1))
            for c in np.flatnonzero(np.diff(edges)):
                part = slice(edges[c], edges[c + 1])
                logs[part] -= _log_sums(predicted[part], self.weights[self.start + 1 + members[c]])
            found[begin + words] = logs
        return found / np.log(10)

    def text_scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """Per text, the sum of its outputs' log10 probabilities."""
        # The first start has no words before it; each text's sum also takes in the start behind which it stands.
        logs = np.concatenate([np.zeros(CONTEXT), self.log_probabilities(self.joined(texts))])
        lengths = np.array([CONTEXT + len(text) for text in texts])
        return np.add.reduceat(logs, np.cumsum(lengths) - lengths)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)


def _log_sums(predicted: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The log of the sum of exponentials of all ``rows``' predictions, in blocks that fit a processor's cache."""
    ones, found = np.ones(len(rows), np.float32), np.empty(len(predicted), np.float32)
    for begin in range(0, len(predicted), 1024):
        logits = predicted[begin : begin + 1024] @ rows.T
        most = logits.max()
        if most > 40:  # large enough to overflow when summed
            most = logits.max(axis=1)
            logits -= most[:, None]
        else:
            most = 0
        found[begin : begin + 1024] = np.log(np.exp(logits, out=logits) @ ones) + most
    return found


def _alike(vectors: np.ndarray, classes: int) -> np.ndarray:
    """Deals rows into classes of equal size: halves them again and again along their main direction."""
    found, parts = np.zeros(len(vectors), np.int64), [(np.arange(len(vectors)), 0, classes)]
    while parts:
        rows, first, n = parts.pop()
        if n == 1:
            found[rows] = first
            continue
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        rows = rows[np.argsort(centred @ direction, kind="stable")]
        half = n // 2
        cut = len(rows) * half // n
        parts += [(rows[:cut], first, half), (rows[cut:], first + half, n - half)]
    return found


def _with_classes(model: LanguageModel, classes: np.ndarray, n: int) -> LanguageModel:
    """The model with new classes, each of which starts as the mean of its words."""
    shares = np.bincount(classes, model.share, n)
    own = model.weights[model.start + 1 : 2 * model.start + 1]
    means = np.column_stack([np.bincount(classes, model.share * own[:, i], n) / shares for i in range(SIZE)] + [np.log(shares)])
    weights = np.concatenate([model.weights[: 2 * model.start + 1], means, model.weights[-CONTEXT:]])
    return dataclasses.replace(model, classes=classes, weights=weights.astype(np.float32))


class _Learner:
    """Fits a copy of a model's weights to the texts of one task."""

    def __init__(self, model: LanguageModel, noise: int = 32):
        self.model = dataclasses.replace(model, weights=model.weights.copy())
        self.spread = np.full(model.weights.shape, 1e-3, np.float32)
        self.used = np.zeros(len(model.weights))
        self.place = np.zeros(len(model.weights), np.int64)
        self.noise = noise
        self.drawn_by = np.cumsum(model.share)
        chance = np.concatenate([model.share, np.bincount(model.classes, model.share, len(model.weights) - model.first_class - CONTEXT)])
        self.chance = np.log(noise * chance).astype(np.float32)
        self.random = np.random.default_rng(11)

    def learn(self, numbers: np.ndarray, passes: int) -> None:
        starts = np.arange(0, len(numbers) - CONTEXT, STEP_WORDS)
        for _ in range(passes):
            for begin in self.random.permutation(starts):
                self.step(numbers[begin : begin + CONTEXT + STEP_WORDS])

    def step(self, numbers: np.ndarray) -> None:
        """Tells each true word, and its class, from noise drawn by the words' shares for all of them together."""
        model, weights, first = self.model, self.model.weights, self.model.start + 1
        words = (numbers[CONTEXT:] != model.start).astype(np.float32)  # starts of texts are not predicted
        own = np.minimum(numbers[CONTEXT:], model.start - 1)
        predicted = model.predicted(numbers) * words[:, None]
        drawn = np.minimum(np.searchsorted(self.drawn_by, self.random.random(self.noise) * self.drawn_by[-1]), model.start - 1)
        rows, slopes, back = [], [], np.zeros_like(predicted)
        for true, false in ((own, drawn), (model.start + model.classes[own], model.start + model.classes[drawn])):
            true_rows, false_rows = weights.take(first + true, axis=0), weights[first + false]
            missed = (1 / (1 + np.exp(self.chance[true] - _products(predicted, true_rows))) - 1)[:, None]
            taken = 1 / (1 + np.exp(self.chance[false] - predicted @ false_rows.T))
            back += missed * true_rows + taken @ false_rows
            rows += [first + true, first + false]
            slopes += [missed * predicted, taken.T @ predicted]
        back *= words[:, None]
        back[:, -1] = 0
        before, places = weights.take(numbers[:-1], axis=0), weights[-CONTEXT:]
        to_words, to_places = np.zeros_like(before), np.empty_like(places)
        for i in range(CONTEXT):
            part = slice(CONTEXT - 1 - i, CONTEXT - 1 - i + len(back))
            to_words[part] += back * places[i]
            to_places[i] = np.einsum("ij,ij->j", before[part], back)
        rows += [numbers[:-1], np.arange(len(weights) - CONTEXT, len(weights))]
        self.change(np.concatenate(rows), np.concatenate([*slopes, to_words, to_places]))

    def change(self, rows: np.ndarray, slopes: np.ndarray, rate: float = 0.05) -> None:
        """Moves each row against the sum of its slopes, less the more it has been moved."""
        self.place[rows] = -1
        found = np.flatnonzero(self.place)
        self.place[found] = np.arange(len(found))
        cells = self.place[rows][:, None] * (SIZE + 1) + np.arange(SIZE + 1)
        self.place[found] = 0
        sums = np.bincount(cells.ravel(), slopes.ravel(), len(found) * (SIZE + 1)).reshape(-1, SIZE + 1).astype(np.float32)
        spread = self.spread[found] + sums * sums / STEP_WORDS
        self.spread[found] = spread
        self.model.weights[found] -= rate * sums / np.sqrt(STEP_WORDS * spread)
        self.used[found] += 1


def _learnt(docs: DataFrame, model: LanguageModel, passes: int) -> LanguageModel:
    """The model after each task has learnt from its texts: the mean of the tasks' rows, by how often each was used."""
    names = [f"w{i}" for i in range(SIZE + 1)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, learner, held, size = WordCodes(), _Learner(model), [], 0
        for (text,) in rows_of(batches):
            outputs = model.outputs(codes.of_text(text))
            # A text longer than what is held is learnt from in parts.
            for begin in range(0, len(outputs), HELD_WORDS):
                held.append(outputs[begin : begin + HELD_WORDS])
                size += len(held[-1]) + CONTEXT
                if size >= HELD_WORDS:
                    learner.learn(model.joined(held), passes)
                    held, size = [], 0
        if held:
            learner.learn(model.joined(held), passes)
        rows = np.flatnonzero(learner.used)
        columns = [pa.array(rows), pa.array(learner.used[rows]), *(pa.array(c.astype(np.float64)) for c in learner.model.weights[rows].T)]
        yield pa.RecordBatch.from_arrays(columns, ["row", "used", *names])

    parts = docs.select("text").mapInArrow(run, "row long, used double, " + ", ".join(f"{n} double" for n in names))
    means = parts.groupBy("row").agg(*((F.sum(F.col(n) * F.col("used")) / F.sum("used")).alias(n) for n in names)).toArrow()
    weights = model.weights.copy()
    weights[means["row"].to_numpy()] = np.column_stack([means[n].to_numpy() for n in names])
    return dataclasses.replace(model, weights=weights)


def fit_language_model(docs: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """Learns from all words of all ``docs``: the model and the table of word counts, written to the shared folder."""
    counts = staged(count_words(docs), "word-counts")
    ending = F.pmod("code", F.lit(ENDINGS))
    of_endings = np.zeros((ENDINGS, 2))
    for row in counts.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("n").alias("words")).collect():
        of_endings[row.ending] = row.n, row.words
    total, distinct = (int(x) for x in of_endings.sum(axis=0))
    n_classes = 1 + int(0.7 * total**0.25)
    top = min(n_classes**2, distinct)
    frequent_first = counts.orderBy(F.desc("n"), "code").limit(max(CARRIED_COUNTS, top)).toArrow()
    codes, n = (frequent_first[c].to_numpy() for c in ("code", "n"))
    codes = codes.view(np.uint64)
    np.subtract.at(of_endings, (codes[:top] % np.uint64(ENDINGS)).astype(int), np.column_stack([n[:top], np.ones(top)]))
    order, own = np.argsort(codes), np.argsort(codes[:top])
    share = np.concatenate([n[:top][own], of_endings[:, 0]]) + 1.0
    share /= share.sum()
    outputs, random = len(share), np.random.default_rng(7)
    weights = np.zeros((2 * outputs + 1 + CONTEXT, SIZE + 1), np.float32)
    weights[: outputs + 1, :SIZE] = random.normal(0, 0.3, (outputs + 1, SIZE))
    weights[outputs + 1 : 2 * outputs + 1, -1] = np.log(share)
    weights[-CONTEXT:] = 1 / CONTEXT
    model = LanguageModel(
        total, distinct, codes[order], n[order], codes[:top][own],
        np.log10(of_endings[:, 0] + UNSEEN * (of_endings[:, 1] + 1)), share, np.zeros(outputs, np.int64), weights,
    )
    model = _with_classes(model, np.arange(outputs) % n_classes, n_classes)
    passes = max(1, min(50, LEAST_LEARNT // max(1, total)))
    for part in range(ROUNDS if total else 0):
        model = _learnt(docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == part), model, passes)
        if part == 0:
            model = _with_classes(model, _alike(model.weights[outputs + 1 : 2 * outputs + 1, :SIZE], n_classes), n_classes)
    return model, counts


def score_texts(docs: DataFrame, model: LanguageModel, counts: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document: its id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Tokens are the text's words and its end; null texts have only an end.
    ``n_known`` of them occur in the training texts.  ``score`` is the log10
    probability of the text by the model, ``base_score`` that by word counts
    alone.  Repeated rows each get a row.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, row = WordCodes(), TaskContext.get().partitionId() << 33
        names = ["row", "id", "n_tokens", "carried_known", "carried_sum", "frequent_sum", "score", "rest"]
        for batch in batches:
            out, held, size, scores = [], [], 0, []
            for _, text in rows_of([batch]):
                codes = words.of_text(text)
                outputs = model.outputs(codes)
                at = np.minimum(np.searchsorted(model.carried, codes), max(0, len(model.carried) - 1))
                known = model.carried[at] == codes if len(model.carried) else np.zeros(len(codes), bool)
                logs = np.log10(model.carried_n[at[known]] + UNSEEN)
                own = outputs[known] < len(model.frequent)
                shared = model.log_share[outputs[outputs >= len(model.frequent)] - len(model.frequent)].sum()
                out.append((row, len(codes), int(known.sum()), logs.sum(), logs[own].sum(), -shared, codes[~known].view(np.int64)))
                row += 1
                held.append(outputs)
                size += len(outputs)
                if size >= SCORED_WORDS:
                    scores.append(model.text_scores(held))
                    held, size = [], 0
            if held:
                scores.append(model.text_scores(held))
            out = [(*o[:5], o[5] + s, o[6]) for o, s in zip(out, np.concatenate(scores or [[]]), strict=True)]
            columns = list(zip(*out, strict=True)) or [()] * 7
            types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([arrays[0], batch.column("id"), *arrays[1:]], names)

    columns = f"row long, id {id_type}, n_tokens long, carried_known long, carried_sum double, frequent_sum double, score double, rest array<long>"
    texts = staged(docs.select(F.col(id_column).alias("id"), "text").mapInArrow(run, columns), "scored-texts")
    n = F.coalesce("n", F.lit(0))
    rest = (
        texts.select("row", F.explode("rest").alias("code"))
        .join(counts, "code", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(n + UNSEEN)).alias("rest_sum"), F.sum((n > 0).cast("long")).alias("rest_known"))
    )
    all_logs = F.col("carried_sum") + F.coalesce("rest_sum", F.lit(0.0))
    log_total = float(np.log10(model.total + UNSEEN * (model.distinct + 1)))
    return texts.drop("rest").join(rest, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens",
        (F.col("carried_known") + F.coalesce("rest_known", F.lit(0))).alias("n_known"),
        (all_logs - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("score") + all_logs - F.col("frequent_sum")).alias("score"),
    )
