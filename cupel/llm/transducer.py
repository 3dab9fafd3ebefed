"""Constant-memory state machines for byte-pair encoding (symbols to tokens) and decoding (tokens to text)."""

import codecs
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise, repeat

Merge = tuple[int, int, int]

_NO_RANK = sys.maxsize


class MergeTransducer:
    """Applies a ranked list of (left, right, merged) token merges to a stream of symbols.

    Later symbols in a word can change its earlier tokens, but only through a chain of merges with increasing ranks,
    each of which extends one token further back. The longest such chain in the list is the `lookahead`: a token
    that ends at least that many symbols before the last one read is final (Berglund and van der Merwe, "Formalizing
    BPE tokenization", 2023).
    """

    def __init__(self, merges: Sequence[Merge]):
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._results = [merged for _, _, merged in merges]
        self._lengths: dict[int, int] = {}
        # For each token, the maximum length of an input suffix that starts with it and is not yet final.
        lookaheads: dict[int, int] = defaultdict(int)
        used_tokens: set[int] = set()
        for left, right, merged in merges:
            if merged in used_tokens:
                raise ValueError(
                    f"token {merged} is made by a later merge than one that uses it"
                )
            used_tokens.update((left, right))
            self._lengths[merged] = self._length(left) + self._length(right)
            lookaheads[left] = max(
                lookaheads[left], lookaheads[right] + self._length(left)
            )
            lookaheads[merged] = max(lookaheads[merged], lookaheads[left])
        self.lookahead = max(lookaheads.values(), default=0)
        # Using twice the lookahead lets each step finalize about half of the window.
        self.window_size = 2 * self.lookahead + max(self._lengths.values(), default=1)

    def tokens(self, word: Iterable[int]) -> Iterator[int]:
        """Yield the tokens of a word of any length, buffering only one window of symbols at a time."""
        symbols, window = iter(word), []
        while True:
            window += islice(symbols, self.window_size - len(window))
            if len(window) < self.window_size:
                yield from self._merge(window)
                return
            consumed = 0
            for token in self._merge(window.copy()):
                if consumed + self._length(token) > len(window) - self.lookahead:
                    break
                consumed += self._length(token)
                yield token
            del window[:consumed]

    def _length(self, token: int) -> int:
        return self._lengths.get(token, 1)

    def _merge(self, tokens: list[int]) -> list[int]:
        """Apply merges in place, always choosing the leftmost pair with the lowest rank."""
        get_rank = self._ranks.get
        ranks = [*map(get_rank, pairwise(tokens), repeat(_NO_RANK)), _NO_RANK]
        while (rank := min(ranks)) != _NO_RANK:
            idx = ranks.index(rank)
            del tokens[idx], ranks[idx]
            tokens[idx] = merged = self._results[rank]
            if idx:
                ranks[idx - 1] = get_rank((tokens[idx - 1], merged), _NO_RANK)
            if idx + 1 < len(tokens):
                ranks[idx] = get_rank((merged, tokens[idx + 1]), _NO_RANK)
        return tokens


class TextDecoder:
    """Incrementally decodes token ids to text, buffering any partial character that the next token may complete.

    Invalid UTF-8 is replaced with U+FFFD. `separator` is inserted between consecutive tokens.
    """

    def __init__(self, token_bytes: Sequence[bytes], separator: bytes = b""):
        self._token_bytes = token_bytes
        self._separator = separator
        self._unfinished = self._gap = b""

    def feed(self, ids: Sequence[int]) -> str:
        """Decode `ids` and return the characters that they complete."""
        if not ids:
            return ""
        content = (
            self._unfinished
            + self._gap
            + self._separator.join(map(self._token_bytes.__getitem__, ids))
        )
        text, consumed = codecs.utf_8_decode(content, "replace", False)
        self._unfinished, self._gap = content[consumed:], self._separator
        return text

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        remaining, self._unfinished, self._gap = self._unfinished, b"", b""
        return remaining.decode(errors="replace")
