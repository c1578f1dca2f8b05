import sys

import pyarrow as pa
import pytest
import tiktoken

from aislewise.llm.byte_bpe import SPLIT_PATTERN, pre_tokenize

SURROGATES = range(0xD800, 0xE000)


@pytest.mark.parametrize("character_class", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(character_class):
    text = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if code_point not in SURROGATES
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    reference = tiktoken.Encoding(
        "test", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    (pre_tokens,) = pre_tokenize(pa.array([text]), character_class)
    assert not set(pre_tokens) ^ set(reference.decode(reference.encode_ordinary(text)))


def test_letter_from_newer_unicode_version_splits_word_and_is_preserved():
    pre_tokens = pre_tokenize(
        pa.array(["plain", "ab\ua7ce!cd \uffff", ""]), SPLIT_PATTERN
    )
    assert pre_tokens == [["plain"], ["ab", "\ua7ce!", "cd", " \uffff"], []]
