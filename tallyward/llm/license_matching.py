"""Detect licence notices anywhere in a text by cosine similarity to templates, using sparse TF-IDF vectors."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

# Every template contains one of these keywords, so a passage without any cannot be a notice.
LICENSE_HINT_PATTERN = (
    r"(?i)licen[sc]|copyright|public domain|creative commons|\bcc[ -]?(by|0)\b"
)
UNRECOGNISED = "NOASSERTION"

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_SENTENCE_END_PATTERN = re.compile(r"\n|(?<=[.;])\s")
_MIN_KNOWN_SHARE = 0.5


def _words(text: str) -> list[str]:
    """Tokenise into lowercase words and version numbers, normalising `3.0` to `3` and `licence` to `license`."""
    return [
        word.removesuffix(".0")
        for word in _WORD_PATTERN.findall(text.lower().replace("licenc", "licens"))
    ]


def _count_terms(words: list[str]) -> Counter:
    return Counter([*words, *pairwise(words)])


def _has_version_mismatch(words: list[str], template_words: list[str]) -> bool:
    """Return whether both the words and the template specify a version, but none of the template's versions appear."""
    template_versions = [
        (prefix, word) for prefix, word in pairwise(template_words) if word[0].isdigit()
    ]
    version_prefixes = {"version", "v", *(prefix for prefix, _ in template_versions)}
    has_version = any(
        prefix in version_prefixes and word[0].isdigit()
        for prefix, word in pairwise(words)
    )
    return (
        bool(template_versions)
        and has_version
        and not any(version in words for _, version in template_versions)
    )


class TemplateIndex:
    """Inverted index of `(licence, text)` templates, with L2-normalised TF-IDF weights for unigrams and bigrams.

    A term's document frequency is the number of licences that use it, which downweights shared boilerplate.
    Out-of-vocabulary terms get the highest weight, so unrelated texts and unknown licences score low.
    """

    def __init__(self, templates: Sequence[tuple[str, str]]):
        templates = sorted(templates)
        self.licenses = [name for name, _ in templates]
        self.texts = texts = [_words(text) for _, text in templates]
        self.longest = max(map(len, texts), default=0)
        doc_frequencies = Counter(
            term
            for term, _ in {
                (t, name)
                for name, words in zip(self.licenses, texts)
                for t in _count_terms(words)
            }
        )
        self.unseen_idf = math.log(len(set(self.licenses)) + 2)
        self.idf = {
            term: self.unseen_idf - math.log(count)
            for term, count in doc_frequencies.items()
        }

        postings = defaultdict(list)
        for template_id, words in enumerate(texts):
            for term, weight in self._unit_vector(words).items():
                postings[term].append((template_id, weight))
        self.postings = {
            term: tuple(map(np.array, zip(*entries)))
            for term, entries in postings.items()
        }

    def best_match(self, words: list[str]) -> tuple[float, str]:
        """Return the cosine similarity and licence of the nearest template, breaking ties alphabetically.

        Licence terms differ by version, so a version mismatch returns `UNRECOGNISED`, without penalising
        the similarity for the version number.
        """
        similarity, template_id = self._nearest(words)
        if not _has_version_mismatch(words, self.texts[template_id]):
            return similarity, self.licenses[template_id]
        return (
            max(
                similarity,
                self._nearest([word for word in words if not word[0].isdigit()])[0],
            ),
            UNRECOGNISED,
        )

    def notices(
        self, text: str, min_similarity: float, passage_cache: dict
    ) -> list[dict]:
        """Return each `license` matched in the text with its highest `similarity`, best match first.

        `passage_cache` stores the matches for each passage, since headers repeat across files.
        """
        best_scores = {}
        for passage in self._passages(text):
            if passage not in passage_cache:
                passage_cache[passage] = self._best_stretches(passage, min_similarity)
            for similarity, name in passage_cache[passage]:
                best_scores[name] = max(similarity, best_scores.get(name, 0))
        return [
            {"license": name, "similarity": best_scores[name]}
            for name in sorted(best_scores, key=lambda n: (-best_scores[n], n))
        ]

    def _nearest(self, words: list[str]) -> tuple[float, int]:
        similarities = np.zeros(len(self.licenses))
        for term, weight in self._unit_vector(words).items():
            if term in self.postings:
                template_ids, template_weights = self.postings[term]
                similarities[template_ids] += weight * template_weights
        similarities = similarities.round(9)
        return float(similarities.max()), int(similarities.argmax())

    def _unit_vector(self, words: list[str]) -> dict:
        weights = {
            t: (1 + math.log(n)) * self.idf.get(t, self.unseen_idf)
            for t, n in _count_terms(words).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def _trimmed(self, words: list[str]) -> list[str]:
        """Trim unrelated words before and after a notice, such as the name of the work. Keep version numbers."""
        match_indices = [
            i
            for i, bigram in enumerate(pairwise(words))
            if bigram in self.idf or bigram[1][0].isdigit()
        ]
        return words[match_indices[0] : match_indices[-1] + 2] if match_indices else []

    def _passages(self, text: str) -> Iterator[tuple[str, ...]]:
        """Yield runs of consecutive sentences or lines that each contain a licence keyword or mostly template words."""
        passage = []
        for sentence in _SENTENCE_END_PATTERN.split(text):
            words = _words(sentence)
            if sum(word in self.idf for word in words) > _MIN_KNOWN_SHARE * len(
                words
            ) or re.search(LICENSE_HINT_PATTERN, sentence):
                passage.append(" ".join(words))
            elif words and passage:
                yield tuple(passage)
                passage = []
        if passage:
            yield tuple(passage)

    def _best_stretches(
        self, passage: tuple[str, ...], min_similarity: float
    ) -> list[tuple[float, str]]:
        """Match spans of consecutive sentences, resolving overlaps greedily by similarity-weighted length."""
        sentences = [sentence.split() for sentence in passage]
        has_keyword = [
            bool(re.search(LICENSE_HINT_PATTERN, sentence)) for sentence in passage
        ]
        candidates = []
        for first in range(len(sentences)):
            words = []
            for last in range(first, len(sentences)):
                words += sentences[last]
                if any(has_keyword[first : last + 1]):
                    similarity, name = self.best_match(self._trimmed(words))
                    if similarity >= min_similarity:
                        candidates.append(
                            (
                                -(similarity**4) * len(words),
                                first,
                                last,
                                similarity,
                                name,
                            )
                        )
                if len(words) > self.longest:
                    break
        covered_indices, matches = set(), []
        for _, first, last, similarity, name in sorted(candidates):
            if covered_indices.isdisjoint(range(first, last + 1)):
                covered_indices.update(range(first, last + 1))
                matches.append((similarity, name))
        return matches
