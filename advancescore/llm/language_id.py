"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a window of bytes from both sides, gives every position a
probability for each language, and pools these over the whole document.  It
is small enough to be trained here by backpropagation through time, on a
bounded sample of labelled documents; prediction then runs over all texts in
parallel with the fitted weights.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advancescore.session import with_bounded_batches

UNDETERMINED = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[:32] = 32


@dataclass(frozen=True)
class Settings:
    """Size of the network and of its training.

    ``sample_rows`` bounds the labelled documents that are used for
    training and ``sample_chars`` the passage that is used of each.
    """

    hidden: int = 8
    window: int = 96
    sample_rows: int = 2000
    sample_chars: int = 960
    steps: int = 220
    batch: int = 160
    rate: float = 0.02
    seed: int = 11


@dataclass
class Network:
    """``inputs``: gate inputs by byte, for both directions; gates are update, reset and candidate."""

    languages: list[str]
    window: int
    inputs: np.ndarray  # (2, 256, 3 * hidden)
    recurrent: np.ndarray  # (2, 3 * hidden, hidden)
    output: np.ndarray  # (languages, 2 * hidden)
    bias: np.ndarray  # (languages,)

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]


def windows_of(data: bytes, width: int) -> np.ndarray:
    """The whole text as rows of ``width`` lower-cased bytes; the last row is filled up with zeros."""
    rows = np.zeros(-(-len(data) // width) * width, dtype=np.uint8)
    rows[: len(data)] = np.maximum(_LOWER[np.frombuffer(data, dtype=np.uint8)], 1)
    return rows.reshape(-1, width)


def _states(net: Network, rows: np.ndarray, keep: bool = False):
    """Hidden states (time, direction, hidden, rows) in reading order of each direction, and the gates if asked for."""
    n, width = rows.shape
    hidden = net.recurrent.shape[2]
    order = np.ascontiguousarray(rows.T)
    state = np.zeros((2, hidden, n), dtype=np.float32)
    states = np.empty((width, 2, hidden, n), dtype=np.float32)
    given = np.empty((2, 3 * hidden, n), dtype=np.float32)
    gates = []
    for t in range(width):
        given[0] = net.inputs[0][order[t]].T
        given[1] = net.inputs[1][order[width - 1 - t]].T
        memory = np.matmul(net.recurrent, state)
        # sigmoid gates as (tanh(x) + 1) / 2; the weights are learned for x, half the usual input
        both = np.tanh(given[:, : 2 * hidden] + memory[:, : 2 * hidden])
        both += 1
        both *= 0.5
        update, reset = both[:, :hidden], both[:, hidden:]
        candidate = reset * memory[:, 2 * hidden :]
        candidate += given[:, 2 * hidden :]
        np.tanh(candidate, out=candidate)
        if keep:
            gates.append((update, reset, candidate, memory[:, 2 * hidden :], state))
        after = states[t]
        np.subtract(state, candidate, out=after)
        after *= update
        after += candidate
        state = after
    return states, gates


def _position_scores(net: Network, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities (time, language, rows) of every position, and the joined states of both directions."""
    joined = np.concatenate([states[:, 0], states[::-1, 1]], axis=1)
    scores = np.matmul(net.output, joined)
    scores += net.bias[:, None]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores, joined


def _gradients(net: Network, rows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy of all positions, by backpropagation through time."""
    width, hidden = rows.shape[1], net.recurrent.shape[2]
    states, gates = _states(net, rows, keep=True)
    wrong, joined = _position_scores(net, states)
    wrong[:, target, np.arange(len(rows))] -= 1
    real = rows.T > 0
    wrong *= (real / np.float32(real.sum()))[:, None]
    d_output = np.matmul(wrong, joined.transpose(0, 2, 1)).sum(axis=0)
    back = np.matmul(net.output.T, wrong)
    from_output = np.stack([back[:, :hidden], back[::-1, hidden:]], axis=1)
    by_step = np.empty((width, 2, 3 * hidden, len(rows)), dtype=np.float32)
    d_recurrent = np.zeros_like(net.recurrent)
    d_state = np.zeros_like(states[0])
    for t in reversed(range(width)):
        update, reset, candidate, memory, before = gates[t]
        d_state = d_state + from_output[t]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = 2 * d_state * (before - candidate) * update * (1 - update)
        d_reset = 2 * d_candidate * memory * reset * (1 - reset)
        by_step[t] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        own = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        d_recurrent += np.matmul(own, before.transpose(0, 2, 1))
        d_state = d_state * update + np.matmul(net.recurrent.transpose(0, 2, 1), own)
    d_inputs = np.zeros_like(net.inputs)
    for way, seen in enumerate((rows.T, rows.T[::-1])):
        order = np.argsort(seen, axis=None, kind="stable")
        symbols, starts = np.unique(seen.ravel()[order], return_index=True)
        d_inputs[way][symbols] = np.add.reduceat(by_step[:, way].transpose(0, 2, 1).reshape(-1, 3 * hidden)[order], starts)
    return [d_inputs, d_recurrent, d_output, wrong.sum(axis=(0, 2))]


def in_no_language(rows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Rows of text turned into rows of no known language, in three equal parts.

    Shuffled bytes stand for junk, letters swapped for others for unknown
    languages in the same script, and all bytes swapped for other scripts.
    """
    kind = np.arange(len(rows)) % 3
    places = np.where(rows > 0, rng.random(rows.shape), 2).argsort(axis=1)
    tables = np.tile(np.arange(256, dtype=np.uint8), (len(rows), 1))
    for first, end, part in ((97, 123, kind == 1), (33, 256, kind == 2)):
        tables[part, first:end] = rng.permuted(tables[part, first:end], axis=1)
    return np.where((kind == 0)[:, None], np.take_along_axis(rows, places, axis=1), np.take_along_axis(tables, rows, axis=1))


def train(texts: list[str], languages: list[str], settings: Settings = Settings(), unknown: bool = False) -> Network:
    """Fit the network on texts and their languages with Adam; languages are drawn equally often.

    With ``unknown`` it also learns UNDETERMINED, from the same texts made unreadable.
    """
    rng = np.random.default_rng(settings.seed)
    names = sorted(set(languages))
    if unknown and names:
        names.append(UNDETERMINED)
    hidden = settings.hidden
    net = Network(
        names,
        settings.window,
        rng.normal(0, 0.3, (2, 256, 3 * hidden)).astype(np.float32),
        rng.normal(0, hidden**-0.5, (2, 3 * hidden, hidden)).astype(np.float32),
        rng.normal(0, 0.3, (len(names), 2 * hidden)).astype(np.float32),
        np.zeros(len(names), dtype=np.float32),
    )
    if len(names) < 2:
        return net
    cut = [[windows_of(t.encode("utf-8", "replace"), settings.window) for t, x in zip(texts, languages, strict=True) if x == name and t] for name in names]
    rows = [np.concatenate(x) if x else np.ones((1, settings.window), dtype=np.uint8) for x in cut]
    if unknown:
        rows[-1] = in_no_language(rng.permutation(np.concatenate(rows[:-1])), rng)
    first = [np.zeros_like(w) for w in net.weights()]
    second = [np.zeros_like(w) for w in net.weights()]
    each = max(1, settings.batch // len(names))
    target = np.repeat(np.arange(len(names)), each)
    for step in range(1, settings.steps + 1):
        batch = np.concatenate([r[rng.integers(0, len(r), each)] for r in rows])
        rate = settings.rate * (1 - step / (settings.steps + 1)) ** 0.5
        for w, g, m, v in zip(net.weights(), _gradients(net, batch, target), first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return net


def predict(net: Network, texts: list[str | None], rows_at_once: int = 1024) -> tuple[list[str], np.ndarray]:
    """Language and pooled probability of each whole text; UNDETERMINED and 0 where there is no letter."""
    known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
    languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if not known or not net.languages:
        return languages, scores
    total = np.zeros((len(texts), len(net.languages)))
    held, owners, waiting = [], [], 0

    def add_up() -> None:
        rows, owner = np.concatenate(held), np.concatenate(owners)
        for a in range(0, len(rows), rows_at_once):
            part = rows[a : a + rows_at_once]
            by_position, _ = _position_scores(net, _states(net, part)[0])
            by_position *= (part.T > 0)[:, None]
            np.add.at(total, owner[a : a + rows_at_once], by_position.sum(axis=0).T)
        held.clear()
        owners.clear()

    for i in known:
        rows = windows_of(texts[i].encode("utf-8", "replace"), net.window)
        held.append(rows)
        owners.append(np.full(len(rows), i))
        waiting += len(rows)
        if waiting >= 8 * rows_at_once:
            add_up()
            waiting = 0
    if held:
        add_up()
    share = total[known] / total[known].sum(axis=1, keepdims=True)
    for i, best, score in zip(known, share.argmax(axis=1), share.max(axis=1), strict=True):
        languages[i], scores[i] = net.languages[best], min(float(score), 1.0)
    return languages, scores


def fit_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", settings: Settings = Settings(), unknown: bool = False
) -> Network:
    """Train on a bounded sample: passages from about ``sample_rows`` documents, shared equally among the languages.

    Rows are counted per language first; then only those of the least hashes
    of id and text are fetched, so what reaches Spark's driver depends neither
    on the size nor on the partitions of the table, and rare languages get
    their share.  Rows without text or language are left out.  Id and hash
    only choose the sample; the network sees nothing but text.  With
    ``unknown`` the network also learns to tell text in no known language.
    """
    text, key = F.col(text_col).cast("string"), F.xxhash64(F.col(id_col), F.col(text_col))
    rows = labelled.where(text.isNotNull() & F.col(lang_col).isNotNull())
    counts = rows.groupBy(F.col(lang_col).cast("string").alias("lang")).count().collect()
    if not counts:
        return train([], [], settings, unknown)
    each = max(1, settings.sample_rows // len(counts))
    enough = each + 5 * each**0.5 + 5  # so many rows are expected under the limit that ``each`` are sure to be there
    limits = F.create_map(*[F.lit(x) for c in counts for x in (c["lang"], min(1.0, enough / c["count"]))])
    room = F.greatest(F.length(text) - settings.sample_chars, F.lit(0)) + 1
    passage = F.substr(text, (F.pmod(key, room) + 1).cast("int"), F.lit(settings.sample_chars))
    place = F.shiftrightunsigned(key, 1) / float(1 << 63)
    near = rows.where(place <= limits[F.col(lang_col).cast("string")])
    fetched = near.select(F.col(lang_col).cast("string").alias("lang"), key.alias("key"), passage.alias("passage")).distinct().collect()
    chosen = [r for _, group in groupby(sorted(fetched), key=itemgetter(0)) for r in islice(group, each)]
    return train([r["passage"] for r in chosen], [r["lang"] for r in chosen], settings, unknown)


def language_of(net: Network):
    """A column function: the struct (lang_pred, score) of a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        languages, scores = predict(net, texts.tolist())
        return pd.DataFrame({"lang_pred": languages, "score": scores})

    return predicted


def identify_language(docs: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, predicted language and its pooled probability.

    A NULL text, or one without any letter, gets ``und`` and 0; NULL ids stay
    NULL; repeated rows are answered alike; other columns are ignored.
    """
    found = language_of(net)(F.col(text_col).cast("string"))
    return with_bounded_batches(docs).select(F.col(id_col).alias("doc_id"), found.alias("found")).select("doc_id", "found.*")


def in_known_language(docs: DataFrame, net: Network, least_unknown: float = 0.75, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without texts in no known language; a missing ``lang_col`` value is filled in.

    Rows without a letter go, and those of any length that ``net``, fitted with
    ``unknown``, gives no language with a probability of ``least_unknown`` or
    more.  A less certain one stays as ``und``.  A network that has learned no
    language can't judge any: then all texts with letters stay as they are.
    """
    if not net.languages:
        return docs.where(F.col(text_col).cast("string").rlike(r"\p{L}"))
    # a repeatable function would run twice per text: once for the filter pushed below, once for the column
    once = language_of(net).asNondeterministic()
    found = with_bounded_batches(docs).withColumn("__found", once(F.col(text_col).cast("string")))
    # only texts without a letter have probability 0
    kept = found.where((F.col("__found.lang_pred") != UNDETERMINED) | ((F.col("__found.score") > 0) & (F.col("__found.score") < least_unknown)))
    return kept.withColumn(lang_col, F.coalesce(lang_col, "__found.lang_pred")).select(*docs.columns)
