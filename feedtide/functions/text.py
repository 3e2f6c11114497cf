"""Tokenizers that extract hashtags, mentions and words from a post's text.

Every tokenizer returns an empty array, not null, for null text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ENGLISH = "en"

# Tokenizer character classes: punctuation removed anywhere in a word, and the delimiters between
# the tokens used for track matching.
PUNCTUATION = r'[.,!?"\n]'
WHITE_SPACE = r"[ \t\n\x0B\f\r]"

# Each pattern matches its literal prefix before any lookbehind, which is much faster than
# evaluating the lookbehind at every character.
_HASHTAG = r"#(?<![^ ]#)[^ ]*"
_MENTION = r"@(?<![A-Za-z0-9_]@)([A-Za-z0-9_]+)"
_PLAIN_WORD = r" ([a-z]++)(?![^ ])"
# Capture the token after a space, excluding at most one leading and one trailing symbol.
_STRIPPED_WORD = r" [^\w ]?+(\w*[^ ]*)(?:(?<=\w)|[^ ])"
_TOPIC = r"\A#*([\p{L}\p{M}\p{Nd}_]*)"
_LINK = r"https?://\S++"
_TOKEN = r"[#@]?[\p{L}\p{N}][\p{L}\p{M}\p{N}_]*+(?:['-]\p{L}++)*+|[:;][()]|\p{So}"


def is_english() -> Column:
    """Check whether the feed marked the post as English. The language code must match exactly."""
    return F.col("lang") == ENGLISH


def english_text() -> Column:
    """Return the text of English posts, and null for other posts to avoid tokenizing them."""
    return F.when(is_english(), F.col("text"))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only ASCII whitespace."""
    return _null_to_empty(text).rlike(rf"\A{WHITE_SPACE}*+\z")


def is_plain_word(word: Column | str) -> Column:
    """Check whether the word consists only of the letters a-z."""
    return _null_to_empty(word).rlike(r"\A[a-z]+\z")


def hashtags(text: Column | str) -> Column:
    """Extract space-delimited tokens that start with ``#``, in order and without normalization."""
    return F.regexp_extract_all(_null_to_empty(text), F.lit(_HASHTAG), 0)


def distinct_hashtags(text: Column | str) -> Column:
    """Extract the distinct hashtags in the text."""
    return F.array_distinct(hashtags(text))


def remove_hashtags(text: Column | str) -> Column:
    """Remove all hashtags from the text."""
    return F.regexp_replace(_null_to_empty(text), _HASHTAG, "")


def hashtag_topic(hashtag: Column | str) -> Column:
    """Return a hashtag's leading letters, digits and underscores, lowercased. May be empty."""
    return F.lower(F.regexp_extract(hashtag, _TOPIC, 1))


def mentions(text: Column | str) -> Column:
    """Extract the distinct lowercased handles mentioned with ``@``, ignoring email addresses."""
    handles = F.regexp_extract_all(_null_to_empty(text), F.lit(_MENTION), 1)
    return F.array_distinct(F.transform(handles, lambda handle: F.lower(handle)))


def tokenize_for_tracking(text: Column | str) -> Column:
    """Lowercase and split on ASCII whitespace, for matching against a track's terms."""
    return split_on_whitespace(_lower_or_empty(text))


def split_on_whitespace(text: Column | str) -> Column:
    """Split on ASCII whitespace, preserving case and empty tokens."""
    return F.split(_null_to_empty(text), WHITE_SPACE)


def tokenize_on_spaces(text: Column | str) -> Column:
    """Lowercase and split on spaces, keeping empty tokens. Tabs are not delimiters."""
    return F.split(_lower_or_empty(text), " ")


def plain_words(text: Column | str) -> Column:
    """Tokenize strictly: lowercase and keep only a-z tokens, so ``good!`` is dropped."""
    return _extract_after_spaces(_lower_or_empty(text), _PLAIN_WORD)


def stripped_words(text: Column | str) -> Column:
    """Tokenize leniently: ``good!`` and ``(good).`` both become ``good``.

    Sentence punctuation and newlines are removed everywhere. Then at most one symbol is stripped
    from each end of a token, so ``##a`` becomes ``#a``.
    """
    without_punctuation = F.regexp_replace(_lower_or_empty(text), PUNCTUATION, "")
    return F.array_remove(
        _extract_after_spaces(without_punctuation, _STRIPPED_WORD), ""
    )


def tokenize_for_model(text: Column | str) -> Column:
    """Extract ML model tokens: the distinct words, tags, emoticons and emoji, in any script."""
    without_links = F.regexp_replace(_lower_or_empty(text), _LINK, " ")
    return F.array_distinct(F.regexp_extract_all(without_links, F.lit(_TOKEN), 0))


def has_link(text: Column | str) -> Column:
    """Check whether the text contains an HTTP(S) URL."""
    return _null_to_empty(text).rlike(_LINK)


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, used to match identical texts without shuffling them."""
    return F.unhex(F.sha2(text, 256))


def _extract_after_spaces(text: Column, pattern: str) -> Column:
    """Extract group 1 from each match of a pattern that starts with the space before a token."""
    return F.regexp_extract_all(F.concat(F.lit(" "), text), F.lit(pattern), 1)


def _null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def _lower_or_empty(text: Column | str) -> Column:
    return F.lower(_null_to_empty(text))
