"""BPE pre-tokenization: split texts into the pre-tokens within which merges are applied."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Pre-tokenization pattern used by GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points assigned as letters or numbers after Unicode 16.0. `regex` matches them as such,
# while tiktoken treats them as unassigned.
POST_UNICODE_16_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
POST_UNICODE_16_PATTERN = regex.sub(
    r"\s*([0-9A-F]+)\s*",
    lambda match: chr(int(match[1], 16)),
    f"[{POST_UNICODE_16_CODE_POINTS}]",
)
NONCHARACTER = chr(0xFFFF)


def split_texts(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> Iterator[list[str]]:
    """Yield the matches of `pattern` in each text, using Unicode 16.0 letter and number classes."""
    compiled_pattern = regex.compile(pattern)
    post_unicode_16_flags = pc.match_substring_regex(texts, POST_UNICODE_16_PATTERN)
    for text, has_post_unicode_16 in zip(
        texts.to_pylist(), post_unicode_16_flags.to_pylist()
    ):
        if has_post_unicode_16:
            masked_text = regex.sub(POST_UNICODE_16_PATTERN, NONCHARACTER, text)
            yield [
                text[match.start() : match.end()]
                for match in compiled_pattern.finditer(masked_text)
            ]
        else:
            yield compiled_pattern.findall(text)
