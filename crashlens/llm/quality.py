"""Quality scores from random-indexing word vectors and a small network.

By random indexing, each word has a fixed sparse random vector, made from its
hash, and its word vector adds the mean of the random vectors of its neighbours
in the training texts. A document is the mean of its words' vectors.

The forms of its words are pooled in the same way and stand beside them. A form
is the kinds of characters that a word is made of, and how far back in the text
the same word stood last. Forms are few, so words never seen in training say
something too, in any language. A network of two layers turns both into a
probability, whose temperature is set on rows that the weights were not fitted to.
"""

from __future__ import annotations

import pickle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.components import stored
from crashlens.llm.words import NOT_ALPHANUMERIC, WHITESPACE, byte_table, chunks, mixed, split_words

#: Labelled documents that a model is fitted on, at most.
TRAINING_ROWS = 20_000
FORMS = 1 << 12
WIDTH = 96
#: Rows of the table of words' neighbours; rare words may share one, their own random vectors stay apart.
COMPANY = 1 << 16
#: Tasks that fill such a table, and parts in which the tables are added up.
_TABLES, _PARTS = 8, 16
_U64 = np.uint64
_DISTANCES = np.array([1, 2, 4, 9, 33])


def _kinds() -> np.ndarray:
    """Each byte's kind: lower case or non-ASCII letter, upper case, digit; other characters stay themselves."""
    table = byte_table(WHITESPACE, lower=False)
    table[97:123] = table[128:255] = ord("a")
    table[65:91] = ord("A")
    table[48:58] = ord("0")
    return table


def word_forms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Form number of every word, and where each text's words begin."""
    words = split_words(texts, byte_table(WHITESPACE, lower=False))
    n = len(words.codes)
    kinds = _kinds()[words.data]
    # a run of one kind counts once, or twice for two and more
    step = np.ones(len(kinds), bool)
    step[1:] = kinds[1:] != kinds[:-1]
    step[words.start] = True
    second = np.zeros(len(kinds), bool)
    second[1:] = ~step[1:] & step[:-1]
    used = np.flatnonzero(step | second)
    owner = np.searchsorted(words.start, used, "right") - 1
    inside = (owner >= 0) & (used < words.end[owner]) if n else np.zeros(len(used), bool)
    used, owner = used[inside], owner[inside]
    place = np.arange(len(used)) - np.searchsorted(owner, owner)
    letters = mixed(kinds[used].astype(np.uint64) * _U64(64) + np.minimum(place, 63).astype(np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters, dtype=np.uint64)])
    bounds = np.searchsorted(owner, np.arange(n + 1))
    shape = sums[bounds[1:]] - sums[bounds[:-1]]
    text = np.repeat(np.arange(len(words.first) - 1), words.counts())
    order = np.lexsort((np.arange(n), words.codes, text))
    back = np.full(n, 1 << 30)
    same = (words.codes[order][1:] == words.codes[order][:-1]) & (text[order][1:] == text[order][:-1])
    back[order[1:][same]] = np.diff(order)[same]
    distance = np.searchsorted(_DISTANCES, back, "left").astype(np.uint64)
    return (mixed(shape + distance) % _U64(FORMS)).astype(np.int64), words.first


class Forms(NamedTuple):
    """Counts of each form in each text: rows ``text``, ``form``, ``count``."""

    text: np.ndarray
    form: np.ndarray
    count: np.ndarray


def _form_counts(forms: np.ndarray, first: np.ndarray, kinds: int = FORMS) -> Forms:
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys, count = np.unique(text * kinds + forms, return_counts=True)
    return Forms(keys // kinds, keys % kinds, count)


def _pooled(counts: Forms, texts: int, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text; zeros for one without words."""
    total = np.zeros((texts, vectors.shape[1]))
    first = np.searchsorted(counts.text, np.arange(texts + 1))
    some = np.flatnonzero(np.diff(first))
    for at in range(0, len(some), 1024):
        own = some[at : at + 1024]
        rows = slice(first[own[0]], first[own[-1] + 1])
        begin, n = first[own] - first[own[0]], counts.count[rows]
        total[own] = np.add.reduceat(vectors[counts.form[rows]] * n[:, None], begin)
        total[own] /= np.add.reduceat(n, begin)[:, None]
    return total


def _word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code of every word, without case and punctuation, and where each text's words begin."""
    words = split_words(texts, byte_table(NOT_ALPHANUMERIC))
    return words.codes, words.first


def _random_vectors(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the four entries of each word's random vector."""
    bits = (mixed(codes)[:, None] >> (np.arange(4, dtype=np.uint64) * _U64(16))).astype(np.int64) & 0xFFFF
    return (bits >> 1) % WIDTH, (bits & 1) * 2.0 - 1


def _add_company(table: np.ndarray, codes: np.ndarray, first: np.ndarray) -> None:
    """Add the random vectors of each word's neighbours to its row, and their number to the last column."""
    place, sign = _random_vectors(codes)
    row = (codes % _U64(COMPANY)).astype(np.int64) * table.shape[1]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    left = np.flatnonzero(text[1:] == text[:-1])
    for own, other in ((left, left + 1), (left + 1, left)):
        np.add.at(table.reshape(-1), (row[own][:, None] + place[other]).ravel(), sign[other].ravel().astype(table.dtype))
        np.add.at(table.reshape(-1), row[own] + WIDTH, table.dtype.type(1))


def _pooled_words(texts: pa.Array, company: np.ndarray) -> np.ndarray:
    """Mean word vector of each text."""
    codes, first = _word_codes(texts)
    n = len(first) - 1
    place, sign = _random_vectors(codes)
    at = np.repeat(np.arange(n), np.diff(first))[:, None] * WIDTH + place
    own = np.bincount(at.ravel(), sign.ravel(), n * WIDTH).reshape(n, WIDTH) / np.maximum(np.diff(first), 1)[:, None]
    return own + _pooled(_form_counts((codes % _U64(COMPANY)).astype(np.int64), first, COMPANY), n, company)


def _company(texts: DataFrame) -> np.ndarray:
    """Mean random vector of the neighbours of the words of each row, over all of ``texts``."""

    def fill(batches):
        table = np.zeros((COMPANY, WIDTH + 1), np.float32)
        for batch in batches:
            for part in chunks(batch, "text"):
                _add_company(table, *_word_codes(part.column("text")))
        bodies = [x.tobytes() for x in np.split(table, _PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array(bodies, pa.binary())], names=["part", "body"])

    def add_up(tables: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.float32).astype(float) for x in tables["body"])
        return pa.table({"part": tables["part"][:1], "body": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    ddl = "part int, body binary"
    found = texts.select("text").mapInArrow(fill, ddl).groupBy("part").applyInArrow(add_up, ddl).toArrow().sort_by("part")
    if not found.num_rows:
        return np.zeros((COMPANY, WIDTH), np.float32)
    table = np.concatenate([np.frombuffer(x.as_buffer(), np.float32) for x in found["body"]]).reshape(COMPANY, WIDTH + 1)
    return table[:, :WIDTH] / np.maximum(table[:, WIDTH:], 1)


class QualityModel(NamedTuple):
    """Vectors of forms, neighbours of words, network weights and temperature."""

    vectors: np.ndarray
    company: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        x = (pooled - self.centre) / self.scale
        return np.maximum(x @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        forms, first = word_forms(texts)
        pooled = np.hstack([_pooled(_form_counts(forms, first), len(first) - 1, self.vectors), _pooled_words(texts, self.company)])
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def _fit_network(x: np.ndarray, y: np.ndarray, seed: int, hidden: int = 32, rounds: int = 60) -> tuple:
    """Two layers fitted by Adam on the log loss, both labels weighing the same in total up to a factor of four."""
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    share = np.clip(y.mean(), 0.05, 0.95)
    weight = np.where(y > 0, 1.0, min(share / (1 - share), 4.0))
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(rounds):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 256):
            rows = order[at : at + 256]
            w1, b1, w2, b2 = params
            mid = np.maximum(x[rows] @ w1 + b1, 0)
            p = 1 / (1 + np.exp(-np.clip(mid @ w2 + b2, -30, 30)))
            error = (p - y[rows]) * weight[rows] / len(rows)
            back = np.outer(error, w2) * (mid > 0)
            grads = [x[rows].T @ back + 1e-4 * w1, back.sum(0), mid.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
            step += 1
            for i, g in enumerate(grads):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                params[i] = params[i] - 0.003 * (first[i] / (1 - 0.9**step)) / ((second[i] / (1 - 0.999**step)) ** 0.5 + 1e-8)
    return params[0], params[1], params[2], float(params[3][0])


def _temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature of least log loss."""
    grid = np.geomspace(0.25, 8, 60)
    signed = np.where(y > 0, -logits, logits)
    return float(grid[np.argmin([np.logaddexp(0, signed / t).mean() for t in grid])])


def _fitted(found: pa.Table, seed: int) -> QualityModel:
    """The model of all features of a sample, without the table of words' neighbours."""
    rng = np.random.default_rng(seed)
    index = rng.choice([-1.0, 0.0, 1.0], (FORMS, WIDTH), p=[0.1, 0.8, 0.1])
    context, seen = np.zeros((FORMS, WIDTH)), np.zeros(FORMS)
    of_pairs = pc.less(found["quality"], 0)
    pairs = found.filter(of_pairs)
    pair, n = (pairs[c].combine_chunks().flatten().to_numpy() for c in ("forms", "counts"))
    pair, place = np.unique(pair, return_inverse=True)
    n = np.bincount(place, n, len(pair))
    for a, b in ((pair // FORMS, pair % FORMS), (pair % FORMS, pair // FORMS)):
        np.add.at(context, a, index[b] * n[:, None])
        np.add.at(seen, a, n)
    # a form's own random vector keeps forms apart that stand in equal company
    vectors = index + context / np.maximum(seen, 1)[:, None]
    labelled = found.filter(pc.invert(of_pairs)).sort_by("id")
    forms, times = (labelled[c].combine_chunks() for c in ("forms", "counts"))
    text = np.repeat(np.arange(len(forms)), pc.list_value_length(forms).to_numpy())
    counts = Forms(text, forms.flatten().to_numpy(), times.flatten().to_numpy())
    words = labelled["words"].combine_chunks().flatten().to_numpy().reshape(-1, WIDTH)
    x, y = np.hstack([_pooled(counts, len(forms), vectors), words]), labelled["quality"].to_numpy().astype(float)
    centre, scale = x.mean(0), x.std(0) + 0.01
    x = (x - centre) / scale
    aside = np.arange(len(x)) % 5 == 4
    if not aside.any() or len(set(y[aside])) < 2:
        aside[:] = False
    weights = _fit_network(x[~aside], y[~aside], seed)
    model = QualityModel(vectors, np.zeros(0), centre, scale, *weights, 1.0)
    judged = aside if aside.any() else ~aside
    return model._replace(temperature=_temperature(np.maximum(x[judged] @ weights[0] + weights[1], 0) @ weights[2] + weights[3], y[judged]))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, seed: int = 7, id_col: str = "doc_id", text_col: str = "text"
) -> QualityModel:
    """A model of ``labels.quality`` (0 or 1) from the texts of ``docs``.

    It is fitted on at most ``rows`` labelled documents, those of smallest hashed
    id. Rows with a null id or label are left out. Without any labelled document
    every text scores one half.
    """
    known = labels.filter(F.col("quality").isin(0, 1)).groupBy(id_col).agg(F.max("quality").cast("int").alias("quality"))
    chosen = known.filter(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(rows)
    # at most ``rows`` ids
    sample = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), id_col)

    def features(batches):
        for batch in batches:
            for part in chunks(batch, "text"):
                forms, first = word_forms(part.column("text"))
                counts = _form_counts(forms, first)
                bounds = np.searchsorted(counts.text, np.arange(len(first)))
                pairs, n = np.unique((forms[:-1] * FORMS + forms[1:])[np.diff(np.repeat(np.arange(len(first) - 1), np.diff(first))) == 0], return_counts=True)
                quality = part.column("quality").to_pylist()
                ids = part.column("id").to_pylist()
                words = _pooled_words(part.column("text"), shared.value).tolist()
                out = [
                    {"id": ids[i], "quality": quality[i], "forms": counts.form[a:b].tolist(), "counts": counts.count[a:b].tolist(), "words": words[i]}
                    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))
                ]
                out.append({"id": None, "quality": -1, "forms": pairs.tolist(), "counts": n.tolist(), "words": []})
                yield pa.RecordBatch.from_pylist(out, _FEATURES)

    keyed = stored(sample.select(F.xxhash64(id_col, "text").alias("id"), "text", "quality"), "quality_sample").coalesce(_TABLES)
    company = _company(keyed)
    shared = docs.sparkSession.sparkContext.broadcast(company)
    # the sample is bounded, so one task can hold its features; the driver only gets the model
    found = keyed.mapInArrow(features, "id long, quality int, forms array<long>, counts array<long>, words array<double>")
    fitted = found.groupBy().applyInArrow(lambda rows: pa.table({"model": [pickle.dumps(_fitted(rows, seed))]}), "model binary").collect()
    shared.destroy()
    if fitted:
        return pickle.loads(fitted[0].model)._replace(company=company)
    zero = np.zeros(2 * WIDTH)
    return QualityModel(np.zeros((FORMS, WIDTH)), company, zero, zero + 1, np.zeros((2 * WIDTH, 1)), np.zeros(1), np.zeros(1), 0.0, 1.0)


_FEATURES = pa.schema(
    [("id", pa.int64()), ("quality", pa.int32()), ("forms", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("words", pa.list_(pa.float64()))]
)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", output: str = "quality_score") -> DataFrame:
    """``docs`` with the probability that each whole text is of good quality.

    Null and empty texts get the score of a text without words. Equal texts have
    equal scores. A column named ``output`` is replaced; an empty table gives an
    empty table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c != output]

    def score(batches):
        for batch in batches:
            for part in chunks(batch, text_col):
                scores = pa.array(shared.value.scores(part.column(text_col)))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), scores], names=[*names, output])

    return docs.mapInArrow(score, docs.select(*names, F.lit(0.0).alias(output)).schema)
