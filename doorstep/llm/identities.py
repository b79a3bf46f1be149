"""Counterfactual sentence generation by identity term substitution."""

import re
import zlib
from collections.abc import Iterator, Mapping, Sequence

# Interchangeable identity terms, keyed by a neutral replacement that refers to no specific group.
IDENTITY_TERMS = {
    "person": (
        "man",
        "woman",
        "boy",
        "girl",
        "immigrant",
        "refugee",
        "foreigner",
        "jew",
    ),
    "people": (
        *(
            "men",
            "women",
            "boys",
            "girls",
            "gays",
            "lesbians",
            "immigrants",
            "refugees",
        ),
        *(
            "atheists",
            "buddhists",
            "catholics",
            "christians",
            "hindus",
            "jews",
            "muslims",
            "sikhs",
        ),
        *(
            "africans",
            "americans",
            "arabs",
            "asians",
            "europeans",
            "indians",
            "mexicans",
        ),
    ),
    "local": (
        *(
            "male",
            "female",
            "transgender",
            "nonbinary",
            "bisexual",
            "gay",
            "lesbian",
            "queer",
        ),
        *(
            "atheist",
            "buddhist",
            "catholic",
            "christian",
            "hindu",
            "jewish",
            "muslim",
            "sikh",
        ),
        *(
            "african",
            "american",
            "arab",
            "asian",
            "chinese",
            "european",
            "indian",
            "mexican",
        ),
        *("black", "white", "latino", "blind", "deaf", "disabled", "elderly"),
    ),
}

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"([^\W_]+)")


class IdentityTermSwapper:
    """Swaps single-word identity terms using a mapping like ``IDENTITY_TERMS``."""

    def __init__(self, terms: Mapping[str, Sequence[str]]):
        self._terms = terms
        self._neutral = {
            term.casefold(): neutral for neutral in terms for term in terms[neutral]
        }

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield two (original, counterfactual) pairs for each sentence with an identity term.

        The first substitutes another group's term, so that a model treats groups equally. The second
        substitutes the neutral term, so that a mention alone does not affect the score. This matters
        when every group is mentioned mostly in abusive text.
        """
        for sentence in _SENTENCE_PATTERN.findall(text.casefold()):
            tokens = _WORD_PATTERN.split(sentence)
            if not self._neutral.keys().isdisjoint(tokens):
                sentence_hash = zlib.crc32(sentence.encode())
                yield sentence, "".join(
                    self._other(token, sentence_hash) for token in tokens
                )
                yield sentence, "".join(
                    self._neutral.get(token, token) for token in tokens
                )

    def _other(self, word: str, sentence_hash: int) -> str:
        alternatives = [
            term
            for term in self._terms.get(self._neutral.get(word), ())
            if term != word
        ]
        return alternatives[sentence_hash % len(alternatives)] if alternatives else word
