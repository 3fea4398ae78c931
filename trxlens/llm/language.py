"""Language identification by piece probabilities, with every way of cutting a word into pieces counted.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability sums the products of its pieces' probabilities over all
segmentations, which a forward pass finds in one sweep; training runs the same
lattice forward and backward to share each word among its segmentations.
"""

from __future__ import annotations

import functools
import re
import warnings
from dataclasses import dataclass

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame, functions as F

from trxlens.llm.arrow_rows import id_remainder, map_batches, score_texts, slices

UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
# Letters of scripts that put no spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and Han.
_UNSPACED = "\u0e01-\u0e4e\u0e81-\u0ecd\u0edc-\u0edf\u0f40-\u0fbc\u1000-\u103f\u1050-\u108f\u1780-\u17d3\u3005\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_HAS_UNSPACED = re.compile(f"[{_UNSPACED}]")
_STRETCHES = re.compile(f"[{_UNSPACED}]+|(?:(?![{_UNSPACED}])[^\\W\\d_])+")
_LONGEST_PIECE = 6
_TAUGHT = 24  # longer runs of letters teach in stretches of this length; they are scored whole
_PAD = "\0"
_WORDS_KEPT = 400_000


@functools.lru_cache(maxsize=2)
def piece_ids(model_file: str) -> dict[str, int]:
    """Lower-case letter pieces of the vocabulary, numbered; a leading mark stands for a word's start."""
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {processor.id_to_piece(i).lower() for i in range(processor.get_piece_size())}
    return {p: i for i, p in enumerate(sorted(p for p in pieces if len(p) <= _LONGEST_PIECE and _LETTERS.fullmatch(p.lstrip("▁") or "a")))}


def words(text: str) -> list[str]:
    """Runs of letters in lower case; letters of scripts without spaces form runs of their own."""
    found = _LETTERS.findall(text.lower())
    if text.isascii():
        return found
    if _HAS_UNSPACED.search(text):
        found = [x for w in found for x in (_STRETCHES.findall(w) if _HAS_UNSPACED.search(w) else (w,))]
    # Signs such as "½" count as word characters without being letters.
    return [x for w in found for x in ((w,) if w.isalpha() else "".join([c if c.isalpha() else " " for c in w]).split())]


@dataclass
class LanguageModel:
    """``pieces``: probabilities by piece and language; its last two rows are an unknown letter and no piece."""

    languages: list[str]
    vocabulary: str
    pieces: np.ndarray

    def lattice(self, group: list[str]) -> np.ndarray:
        """Piece numbers by word, start and length. Behind a shorter word stand steps of probability 1."""
        get, none, size = piece_ids(self.vocabulary).get, len(self.pieces) - 1, max(map(len, group)) + 1
        lengths = range(1, _LONGEST_PIECE + 1)
        found = [get(w[i : i + k], none) for w in ("▁" + x.ljust(size - 1, _PAD) for x in group) for i in range(size) for k in lengths]
        ids = np.array(found, np.int32).reshape(len(group), size, _LONGEST_PIECE)
        ids[:, :, 0][ids[:, :, 0] == none] = none - 1
        ids[:, :, 0][np.arange(size) > np.array([[len(w)] for w in group])] = none + 1
        return ids

    def forward(self, ids: np.ndarray) -> list[np.ndarray]:
        """By position, the summed probability of all segmentations up to it (by word and language)."""
        sums = [np.ones((len(ids), len(self.languages)))]
        for end in range(1, ids.shape[1] + 1):
            sums.append(sum(sums[end - k] * self.pieces[ids[:, end - k, k - 1]] for k in range(1, min(end, _LONGEST_PIECE) + 1)))
        return sums

    def backward(self, ids: np.ndarray) -> list[np.ndarray]:
        size = ids.shape[1]
        sums = {size: np.ones((len(ids), len(self.languages)))}
        for start in range(size - 1, -1, -1):
            sums[start] = sum(sums[start + k] * self.pieces[ids[:, start, k - 1]] for k in range(1, min(size - start, _LONGEST_PIECE) + 1))
        return [sums[i] for i in range(size + 1)]

    def log_totals(self, ids: np.ndarray) -> np.ndarray:
        """Logarithm of the summed probability of all segmentations; rescaled on the way, so that long runs do not vanish."""
        pieces = np.concatenate((self.pieces, np.ones((1, len(self.languages)))))
        sums, logs = [np.ones((len(ids), len(self.languages)))], 0.0
        for end in range(1, ids.shape[1] + 1):
            sums.append(sum(sums[-k] * pieces[ids[:, end - k, k - 1]] for k in range(1, min(end, _LONGEST_PIECE) + 1)))
            del sums[:-_LONGEST_PIECE]
            if end % 16 == 0:
                last = sums[-1]
                sums, logs = [x / last for x in sums], logs + np.log(last)
        return logs + np.log(sums[-1])

    def log_probabilities(self, found: list[str]) -> np.ndarray:
        out = np.empty((len(found), len(self.languages)), np.float32)
        for own in by_length(found):
            out[own] = self.log_totals(self.lattice([found[i] for i in own]))
        return out


def by_length(found: list[str], most: int = 500_000) -> list[np.ndarray]:
    """Positions of words in groups of one length, of up to double the length for long ones, with ``most`` letters at a time."""
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    sizes = np.where(sizes <= _TAUGHT, sizes, 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    out = []
    for n in np.unique(sizes):
        own, step = np.flatnonzero(sizes == n), max(1, most // int(n))
        out += [own[i : i + step] for i in range(0, len(own), step)]
    return out


def fit(found: list[str], counts: np.ndarray, languages: list[str], vocabulary: str, rounds: int = 4) -> LanguageModel:
    """Expectation maximisation over ``counts`` (by word and language)."""
    own = [np.flatnonzero(column) for column in counts.T]
    return fit_counted({x: ([found[i] for i in at], counts[at, k]) for k, (x, at) in enumerate(zip(languages, own))}, vocabulary, rounds)


def fit_counted(counted: dict[str, tuple[list[str], np.ndarray]], vocabulary: str, rounds: int = 4) -> LanguageModel:
    """Expectation maximisation over each language's own words and their counts."""
    size, languages = len(piece_ids(vocabulary)) + 2, list(counted)
    pieces = np.full((size, len(languages)), 1.0 / size)
    pieces[-1] = 0
    for_lattice = LanguageModel(languages, vocabulary, pieces)
    groups = [[(counts[own, None], for_lattice.lattice([found[i] for i in own])) for own in by_length(found)] for found, counts in counted.values()]
    for _ in range(rounds):
        expected = np.zeros_like(pieces)
        for i, language in enumerate(languages):
            model = LanguageModel([language], vocabulary, np.ascontiguousarray(pieces[:, i : i + 1]))
            for counts, ids in groups[i]:
                before, after = model.forward(ids), model.backward(ids)
                weight = counts / before[-1]
                for start in range(ids.shape[1]):
                    for k in range(1, min(ids.shape[1] - start, _LONGEST_PIECE) + 1):
                        at = ids[:, start, k - 1]
                        share = weight * before[start] * model.pieces[at] * after[start + k]
                        expected[:, i] += np.bincount(at, share[:, 0], size)
        expected[-1] = 0
        common = expected.sum(axis=1, keepdims=True) / expected.sum()
        smoothed = expected + 20 * common + 0.01  # what one language lacks, it takes from all
        smoothed[-1] = 0
        pieces = smoothed / smoothed.sum(axis=0)
    return LanguageModel(languages, vocabulary, pieces)


def train(documents: DataFrame, usable: Column, vocabulary: str, per_language: int = 400) -> LanguageModel | None:
    """Learn from about ``per_language`` different texts of each language, chosen by a hash; copies of a text count once.

    Only ``text`` and non-NULL ``lang`` of ``usable`` rows count. All words of
    the chosen texts are learned from, runs of more than 24 letters in stretches
    of 24. None without any.
    """
    rows = documents.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang", F.xxhash64("text").alias("hash"))
    sizes = {r["lang"]: r["count"] for r in rows.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    chosen = rows.where(F.pmod("hash", F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20)).dropDuplicates(["lang", "hash"])

    def count(batches):
        for batch in slices(batches, "text"):
            found: dict[tuple[str, str], int] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                for word in words(text):
                    for at in range(0, len(word), _TAUGHT):
                        key = lang, word[at : at + _TAUGHT]
                        found[key] = found.get(key, 0) + 1
            yield {"lang": [k[0] for k in found], "word": [k[1] for k in found], "n": list(found.values())}

    counted = map_batches(chosen, count, "lang string, word string, n long").groupBy("word", "lang").agg(F.sum("n").alias("n"))
    table = counted.toArrow().sort_by([("lang", "ascending"), ("word", "ascending")])  # the words of per_language texts a language
    if not table.num_rows:
        return None
    kept: dict[str, tuple[list[str], list[int]]] = {}
    for lang, word, n in zip(*(table[c].to_pylist() for c in ("lang", "word", "n"))):
        kept.setdefault(lang, ([], []))[0].append(word)
        kept[lang][1].append(n)
    return fit_counted({lang: (found, np.array(counts, float)) for lang, (found, counts) in kept.items()}, vocabulary)


class _Scorer:
    """Scores texts in one task, remembering words."""

    def __init__(self, model: LanguageModel):
        self.model, self.known, self.table = model, {}, np.zeros((0, len(model.languages)), np.float32)

    def __call__(self, texts: list[str]) -> dict:
        found = [words(t) for t in texts]
        new = list(set().union(*found) - self.known.keys())
        if len(self.known) + len(new) > _WORDS_KEPT:
            self.known, self.table = {}, self.table[:0]
            new = list(set().union(*found))
        self.known.update(zip(new, range(len(self.table), len(self.table) + len(new))))
        self.table = np.concatenate((self.table, self.model.log_probabilities(new)))
        names, scores = [], []
        for own in found:
            if not own:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            total = self.table[np.fromiter(map(self.known.__getitem__, own), np.int64, len(own))].sum(axis=0, dtype=np.float64)
            best = int(total.argmax())
            names.append(self.model.languages[best])
            scores.append(float(1 / np.exp(np.minimum(total - total[best], 0)).sum()))
        return {"lang_pred": names, "score": scores}


def _score(documents: DataFrame, row: Column, vocabulary: str) -> DataFrame | None:
    """``row`` with the language and its score; None where no text teaches a language."""
    model = train(documents, id_remainder(4) != 2, vocabulary)
    if model is None:
        return None
    scorers: dict[int, _Scorer] = {}  # one per task: a task unpickles its own empty copy

    def score(texts: list[str]) -> dict:
        if 0 not in scorers:
            scorers[0] = _Scorer(model)
        return scorers[0](texts)

    return score_texts(documents, row, score, "lang_pred string, score double")


def identify_languages(documents: DataFrame, vocabulary: str) -> DataFrame:
    """The language of every text of ``documents`` (``doc_id``, ``text``, ``lang``), learned from three quarters of them.

    Documents whose id has a CRC-32 remainder of 2 modulo 4 are held out, and
    rows without an id are not learned from either. ``score`` is the share of
    the predicted language in the text's probability over all languages; a text
    that is NULL or has no letter is ``und`` with score 0, and so is every text
    where none is labelled. Returns ``doc_id, held_out, lang_pred, score``.
    """
    row = F.struct("doc_id", F.coalesce(id_remainder(4) == 2, F.lit(False)).alias("held_out"))
    found = _score(documents, row, vocabulary)
    if found is None:
        found = documents.select(row.alias("row"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return found.select("row.*", "lang_pred", "score")


def drop_unidentified(documents: DataFrame, vocabulary: str) -> DataFrame:
    """The rows that :func:`identify_languages` names a language for, with all their columns; all rows, with a warning, where none is labelled."""
    found = _score(documents, F.struct("*"), vocabulary)
    if found is None:
        warnings.warn("no document has a language to learn from; all are kept", stacklevel=2)
        return documents
    return found.where(F.col("lang_pred") != UNKNOWN).select("row.*")
