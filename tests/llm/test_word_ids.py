"""Words are encoded in groups and get the ids they have alone."""

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from starwright.llm.packing import word_ids


def _tokenizer(known: str) -> Tokenizer:
    tokenizer = Tokenizer(models.BPE({c: i for i, c in enumerate(known)}, [], unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    return tokenizer


class _Counted:
    """A tokenizer that counts the texts it encodes."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.calls = tokenizer, 0

    def encode(self, text, **options):
        self.calls += 1
        return self.tokenizer.encode(text, **options)

    def encode_batch_fast(self, texts, **options):
        self.calls += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


# Words made up for the test; some hold white space or nothing known.
WORDS = ["abc", "b", "\t", "ca\tb", "zz", "c"] * 40


def _alone(tokenizer: Tokenizer, words: list[str]) -> list[list[int]]:
    return [tokenizer.encode(w, add_special_tokens=False).ids for w in words]


def _found(tokenizer, words: list[str]) -> list[list[int]]:
    return [np.frombuffer(x, "<u2").tolist() for x in word_ids(tokenizer, words, np.dtype("<u2"))]


def test_many_words_take_few_calls():
    tokenizer = _tokenizer("?abc\x01")
    counted = _Counted(tokenizer)
    assert _found(counted, WORDS) == _alone(tokenizer, WORDS)
    assert counted.calls < len(WORDS) / 10


def test_words_that_look_like_the_mark_keep_their_ids():
    tokenizer = _tokenizer("?abc\x01")
    words = [*WORDS, "\x01", "a\x01b"]
    assert _found(tokenizer, words) == _alone(tokenizer, words)
    # Here the mark is unknown and has the id of every unknown character.
    tokenizer = _tokenizer("?abc")
    assert _found(tokenizer, WORDS) == _alone(tokenizer, WORDS)
    assert _found(tokenizer, []) == []
