"""A deterministic finite-state transducer that counts tokens for a word-level BPE tokenizer.

The transducer reads one character at a time. Its state is the character class of the current word
and the pending suffix whose tokenization can still change. BPE needs only bounded lookahead
(Berglund and van der Merwe 2023), so the number of states is finite. Each transition outputs the
number of tokens it finalizes.

The full transition table would have billions of entries, and a corpus uses few of them, so
transitions are compiled on first use, as in a lazy DFA.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from functools import lru_cache

from tokenizers import Tokenizer, models, normalizers

from tillhouse.llm.tokenizing import CONTRACTIONS

# A state is one of these class tags plus the pending symbols, so it is portable across processes.
START = "_"
_LETTERS = "L"
_DIGIT = "D"
_SIGNS = "S"
_APOSTROPHE = "A"

_MAX_CACHED_TRANSITIONS = 400_000
_MAX_CACHED_SPLITS = 20_000


class CountingTransducer:
    """Token-counting transducer for a tokenizer definition, which must be word-level BPE."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        config = json.loads(self._tokenizer.to_str())
        model = config["model"]
        end_suffix = model["end_of_word_suffix"]
        inner_merges = [
            (left, right) for left, right in model["merges"] if end_suffix not in right
        ]
        self._unfinished_model = models.BPE(model["vocab"], inner_merges)
        stems = {token.removesuffix(end_suffix) for token in model["vocab"]}
        self._token_prefixes = {
            stem[:end] for stem in stems for end in range(1, len(stem) + 1)
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )

        self._transitions: dict[str, tuple[str, int]] = {}
        self._classify = lru_cache(_MAX_CACHED_SPLITS)(self._classify)
        self._token_ends = lru_cache(_MAX_CACHED_SPLITS)(self._token_ends)

    def input_for(self, text: str | None) -> str:
        """Preprocess a text into transducer input that can be split at any character.

        The result is padded with spaces so it begins and ends in the start state. Special tokens
        are replaced with a digit, since both count as one token and end the preceding word.
        """
        text = self._specials.sub(" 0 ", text or "")
        if not unicodedata.is_normalized("NFC", text):
            text = normalizers.NFC().normalize_str(text)
        return f" {text} "

    def run(self, state: str, text: str) -> tuple[str, int]:
        """Consume ``text`` from ``state`` and return the final state and emitted token count."""
        transitions, total = self._transitions, 0
        for char in text:
            state, emitted = transitions.get(state + char) or self._compile(state, char)
            total += emitted
        return state, total

    def _compile(self, state: str, char: str) -> tuple[str, int]:
        if len(self._transitions) >= _MAX_CACHED_TRANSITIONS:
            self._transitions.clear()
        next_state, total = state, 0
        for char_class, symbols in self._classify(char):
            next_state, emitted = self._advance(next_state, char_class, symbols)
            total += emitted
        self._transitions[state + char] = transition = sys.intern(next_state), total
        return transition

    def _classify(self, char: str) -> list[tuple[str, str]]:
        """Return (character class, byte symbols) pairs for the lowercase form of ``char``.

        Delegates to the tokenizer because its Unicode tables may differ from Python's.
        """
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        result = []
        for lower in self._tokenizer.normalizer.normalize_str(char):
            if not (pieces := split(lower)):
                result.append((START, ""))
            elif len(split(lower * 2)) == 2:
                result.append((_DIGIT, pieces[0][0]))
            else:
                result.append(
                    (_LETTERS if len(split("a" + lower)) == 1 else _SIGNS, pieces[0][0])
                )
        return result

    def _advance(self, state: str, char_class: str, symbols: str) -> tuple[str, int]:
        """Append a character to the current word, or finalize the word and start a new one."""
        current_class, pending = state[0], state[1:]
        if current_class == _APOSTROPHE:
            return self._after_apostrophe(pending, char_class, symbols)
        if char_class == current_class and char_class in (_LETTERS, _SIGNS):
            return self._settle(char_class, pending + symbols)
        next_class = _APOSTROPHE if symbols == "'" else char_class
        return next_class + symbols, len(self._tokenizer.model.tokenize(pending))

    def _after_apostrophe(
        self, pending: str, char_class: str, symbols: str
    ) -> tuple[str, int]:
        """Resolve a leading apostrophe as the start of a contraction or a punctuation sequence."""
        word = pending + symbols
        if word in CONTRACTIONS:
            return START, len(self._tokenizer.model.tokenize(word))
        if symbols and any(
            contraction.startswith(word) for contraction in CONTRACTIONS
        ):
            return _APOSTROPHE + word, 0
        state, prefix_count = _SIGNS + "'", 0
        if pending != "'":
            state, prefix_count = self._advance(state, _LETTERS, pending[1:])
        state, emitted = self._advance(state, char_class, symbols)
        return state, prefix_count + emitted

    def _settle(self, char_class: str, pending: str) -> tuple[str, int]:
        """Emit the leading tokens of a partial word that further input cannot change.

        For any continuation, some token starts within the pending symbols and covers the last one.
        The symbols before that token are tokenized as they would be in isolation, so the leading
        tokens common to all candidate splits are final.
        """
        candidate_starts = (
            i for i in range(len(pending)) if pending[i:] in self._token_prefixes
        )
        splits = [self._token_ends(pending[:start]) for start in candidate_starts]
        emitted = consumed = 0
        for ends in zip(*splits):
            if min(ends) != max(ends):
                break
            emitted, consumed = emitted + 1, ends[0]
        return char_class + pending[consumed:], emitted

    def _token_ends(self, symbols: str) -> list[int]:
        ends = [0]
        for token in self._unfinished_model.tokenize(symbols):
            ends.append(ends[-1] + len(token.value))
        return ends[1:]
