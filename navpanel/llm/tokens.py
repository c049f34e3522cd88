"""Encode whole texts with byte-pair merges as a stream, and decode the ids again.

A token is final as soon as no text that may follow can change it.  How much text
that takes follows from the merge list alone, so the encoder holds one stretch of a
text of that length and passes tokens on, however long the text or its words are.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import weakref
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navpanel.llm.words import slices

#: The vocabulary's rule for splitting a text before any merge.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same rule for texts of ASCII and Latin letters, for the faster standard module.
_SPLIT_LATIN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
_LATIN = re.compile("[\t\n\r -~¡-©«-±´¶-¸»¿-ɏ‐-‧€]*")
#: Words, and pairs of tokens, that are remembered at once: up to so many new and so many older ones.
REMEMBERED = 1 << 15
#: The same where results are small, which leaves memory for more words and saves time.
REMEMBERED_FOR_DIGESTS = 400_000
#: Bytes of words up to which merging step by step is the fastest way.
SHORT_WORD = 48
#: Longer runs of one kind of character are encoded by stretches.
LONG_WORD = 256
#: Bytes of text whose results a task holds at a time; a longer text comes alone.
SLICE = 1 << 19


def byte_characters() -> dict[str, int]:
    """The characters that stand for single bytes in the vocabulary's JSON file.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token that can decide whether it stands.

    A merge is prevented only by an earlier one across its right edge, which in turn
    can be prevented by one still earlier further right.  ``reach`` holds, for each left
    part, the longest such chain among the merges seen so far; ``settled`` adds what
    could break the token while its own right parts were merged.
    """
    reach: dict[bytes, int] = {}
    settled: dict[bytes, int] = {}
    for left, right in merges:
        depth = len(right) + max(reach.get(right, 0), settled.get(right, 0))
        whole = left + right
        settled[whole] = max(settled.get(whole, 0), settled.get(right, 0), reach.get(right, 0))
        reach[left] = max(reach.get(left, 0), depth)
    return max([0, *reach.values(), *settled.values()])


class _Recent(dict):
    """Results of ``find`` that were asked for of late.

    Once full, all become the older ones, of which only those asked for again are kept
    the next time.  So frequent keys stay while the many rare ones of a corpus pass.
    """

    def __init__(self, find: Callable, size: int):
        super().__init__()
        self.find, self.size, self.older = find, size, {}

    def __missing__(self, key):
        found = self.older.get(key)
        if found is None:
            found = self.find(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


class _KnownWords(_Recent):
    """Ids of words met of late; long words are encoded when asked for and not kept."""

    def __init__(self, find: Callable, find_long: Callable, size: int):
        super().__init__(find, size)
        self.find_long = find_long

    def __missing__(self, word: str) -> Iterable[int]:
        if len(word) > LONG_WORD:
            return chain.from_iterable(self.find_long(word))
        return super().__missing__(word)


class StreamingBpe:
    """A byte-level BPE vocabulary read from a tokenizer's JSON file."""

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        model = json.loads(definition)
        to_byte = byte_characters()
        raw = lambda token: bytes(to_byte[c] for c in token)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        merges = [(raw(a), raw(b)) for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.ids = {raw(token): i for token, i in model["model"]["vocab"].items() if token not in self.special}
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.made = {a + b: (rank, a, b) for (a, b), rank in reversed(self.ranks.items())}
        self.bytes = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.names = {i: str(i) for i in self.bytes}
        self.longest = max(map(len, self.ids))
        self.lookahead = sufficient_lookahead(merges)
        self.splits = regex.compile(_SPLIT), re.compile(_SPLIT_LATIN)
        self.stops = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        this = weakref.proxy(self)  # no cycle, so a tokenizer goes as soon as its task ends
        self.together = _Recent(partial(StreamingBpe._stand_together, this), remembered)
        self.known = _KnownWords(partial(StreamingBpe._word, this), partial(StreamingBpe._long_word, this), remembered)

    def _merged(self, word: bytes) -> list[bytes]:
        """Apply the merges in order of rank, of equal ones the left one first: the definition of the encoding."""
        parts, rank_of, never = [word[i : i + 1] for i in range(len(word))], self.ranks.get, len(self.ranks)
        ranked = [rank_of(pair, never) for pair in zip(parts, parts[1:])]
        while ranked and (rank := min(ranked)) < never:
            i = ranked.index(rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranked[i]
            if i < len(ranked):
                ranked[i] = rank_of((parts[i], parts[i + 1]), never)
            if i:
                ranked[i - 1] = rank_of((parts[i - 1], parts[i]), never)
        return parts

    def _stand_together(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether two tokens stay apart when the merges see them side by side.

        Going back in time, the later merge of either side is undone; a merge across the
        edge that comes before it would have taken its parts.  Of equal merges the left
        one comes first.
        """
        (left, right), ranks, made = pair, self.ranks, self.made
        before, apart = len(ranks) + 1, True
        while apart:
            apart = ranks.get((left, right), before) >= before
            left_rank, right_rank = made.get(left, (-1,))[0], made.get(right, (-1,))[0]
            if left_rank < 0 and right_rank < 0:
                break
            if left_rank > right_rank:
                before, left = left_rank, made[left][2]
            else:
                before, right = right_rank + 1, made[right][1]
        return apart

    def _tokens(self, word: bytes) -> list[bytes]:
        """The one way to cut a word into tokens of which all neighbours stand together.

        Longest tokens are tried first; places from which no way led on are kept.
        """
        ids, together, end, longest = self.ids, self.together.__getitem__, len(word), self.longest
        if word in ids and self._merged(word) == [word]:
            return [word]
        found: list[bytes] = []
        at, last, stop, dead = 0, b"", min(longest, end), set()
        while at < end:
            while stop > at:
                token = word[at:stop]
                if token in ids and (not dead or (at, stop) not in dead):
                    if not at or together((last, token)):
                        break
                stop -= 1
            if stop > at:
                found.append(token)
                last, at = token, stop
                stop = end if end - at < longest else at + longest
            else:
                found.pop()
                dead.add((at - len(last), at))
                stop, at = at - 1, at - len(last)
                last = found[-1] if found else b""
        return found

    def _word(self, word: str) -> tuple[int, ...]:
        """Ids of a word; merging takes the square of its length, so only short ones are merged step by step."""
        raw, ids = word.encode(), self.ids
        return tuple([ids[token] for token in (self._merged(raw) if len(raw) <= SHORT_WORD else self._tokens(raw))])

    def _long_word(self, word: str) -> Iterator[tuple[int, ...]]:
        """Ids of a word of any length; only tokens that nothing can change are passed on."""
        held, at, step = b"", 0, LONG_WORD + self.lookahead
        while held or at < len(word):
            while at < len(word) and len(held) < step + self.lookahead:
                held += word[at : at + step].encode()
                at += step
            stable = len(held) if at >= len(word) else len(held) - self.lookahead
            ids, done = [], 0
            for token in self._tokens(held):
                if done + len(token) > stable:
                    break
                ids.append(self.ids[token])
                done += len(token)
            held = held[done:]
            yield tuple(ids)

    def encode(self, text: str) -> Iterator[list[int]]:
        """Ids of a whole text, a stretch at a time."""
        pieces = self.stops.split(text) if self.stops else [text]
        for i, piece in enumerate(pieces):
            if i % 2:
                yield [self.special[piece]]
                continue
            split = self.splits[_LATIN.fullmatch(piece) is not None]
            if len(piece) < 1 << 16:
                yield self._encode_words(split.findall(piece))
                continue
            words = []
            for match in split.finditer(piece):
                words.append(match[0])
                if len(words) == 1 << 14:
                    yield self._encode_words(words)
                    words = []
            yield self._encode_words(words)

    def _encode_words(self, words: list[str]) -> list[int]:
        return list(chain.from_iterable(map(self.known.__getitem__, words)))

    def decode(self, ids: Iterator[list[int]]) -> Iterator[str]:
        """Text of a stream of ids; bytes that end inside a character wait for the next ids."""
        decoder, token = codecs.getincrementaldecoder("utf-8")("replace"), self.bytes
        for some in ids:
            yield decoder.decode(b"".join(map(token.__getitem__, some)))
        yield decoder.decode(b"", final=True)


def _definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _over_texts(documents: DataFrame, tokenizer_file: str, use, schema: str, remembered: int = REMEMBERED) -> DataFrame:
    """Apply ``use(tokenizer, text)`` to each text, with one tokenizer per task."""
    definition = documents.sparkSession.sparkContext.broadcast(_definition(tokenizer_file))
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # a worker that ran other tasks still holds their arrays' memory
        tokenizer = StreamingBpe(definition.value, remembered)
        for batch in chain.from_iterable(slices(b, size=SLICE) for b in batches):
            rows = [use(tokenizer, text.as_py() or "") for text in batch["text"]]
            columns = [pa.array(list(c)) for c in zip(*rows)] if rows else []
            if columns:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def encode_texts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the text decoded from them, for every whole text.

    Null and empty texts have no ids and decode to an empty text.  Strings of special
    tokens in a text become those tokens.  Repeated rows get equal results, and other
    columns are ignored.
    """

    def use(tokenizer: StreamingBpe, text: str) -> tuple[list[int], str]:
        ids = list(chain.from_iterable(tokenizer.encode(text)))
        return ids, "".join(tokenizer.decode(iter([ids])))

    return _over_texts(documents, tokenizer_file, use, "doc_id long, ids array<long>, decoded string")


def encoding_digests(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Number of tokens and SHA-256 of ids and of decoded text, without keeping either.

    ``ids_sha256`` is taken over the decimal ids joined by commas, ``decoded_sha256`` over
    the UTF-8 bytes of the text that the ids decode to.
    """

    def use(tokenizer: StreamingBpe, text: str) -> tuple[int, str, str]:
        ids, decoded, total = hashlib.sha256(), hashlib.sha256(), 0

        def passed_on() -> Iterator[list[int]]:
            nonlocal total
            for some in tokenizer.encode(text):
                if some:
                    ids.update((("," if total else "") + ",".join(map(tokenizer.names.__getitem__, some))).encode())
                    total += len(some)
                    yield some

        for part in tokenizer.decode(passed_on()):
            decoded.update(part.encode())
        return total, ids.hexdigest(), decoded.hexdigest()

    return _over_texts(documents, tokenizer_file, use, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", REMEMBERED_FOR_DIGESTS)
