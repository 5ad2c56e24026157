"""Inverted index of character trigrams for prefiltering the documents a regular expression can match (Cox, 2012).

Postings are bitmaps over blocks of 64 document ids, so each has a fixed size however common its trigram is, and
intersecting postings is a bitwise AND. The index is case-insensitive and uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK_BITS = 6
# A subpattern that matches more strings than this is treated as arbitrary text.
_MAX_EXACT_STRINGS = 12
_PASSAGE_CHARS = 1 << 14


@dataclass(frozen=True)
class TrigramQuery:
    """Boolean query that combines its terms with AND if ``needs_all``, else OR. A term is a trigram or a subquery."""

    needs_all: bool
    terms: tuple[TrigramQuery | str, ...]

    @classmethod
    def of(cls, pattern: str) -> TrigramQuery:
        """Build a query that any text containing a match satisfies, or ``MATCH_ALL`` if no trigrams are required."""
        return _to_query(_analyse_sequence(regex_syntax.parse(pattern)))

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def documents(self, postings: Column) -> Column:
        """Return the bitmap of a block's documents that satisfy the query, given its trigram-to-bitmap map."""
        bitmaps = (
            (
                F.coalesce(postings[term], F.lit(0))
                if isinstance(term, str)
                else term.documents(postings)
            )
            for term in self.terms
        )
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


MATCH_ALL = TrigramQuery(True, ())

# Result of analysing a subpattern: the exact set of strings it can match, or else a trigram query.
_MatchInfo = frozenset[str] | TrigramQuery


def build_index(docs: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Build the postings ``trigram, block, bitmap`` for all trigrams, or for those in ``only`` if given.

    Persist a full index to run new patterns without rescanning every text. Rows with the same id share postings, and
    a null id is treated as 0, which can only add candidates.
    """
    # Use possessive quantifiers: otherwise Java recurses at every switch between BMP and supplementary characters.
    passages = F.regexp_extract_all(
        "text", F.lit(f"(?s)(?=(.{{3,{_PASSAGE_CHARS + 2}}}+)).{{1,{_PASSAGE_CHARS}}}+")
    )
    is_long_text = F.octet_length("text") > _PASSAGE_CHARS
    passages_df = docs.select(
        "doc_id",
        F.explode(F.when(is_long_text, passages).otherwise(F.array("text"))).alias(
            "passage"
        ),
    )
    trigram_pattern = "..." if only is None else _build_trie_pattern(sorted(only))
    trigrams = F.array_distinct(
        F.regexp_extract_all(F.lower("passage"), F.lit(f"(?s)(?=({trigram_pattern}))"))
    )
    trigrams_df = passages_df.select(
        doc_id_block().alias("block"),
        doc_id_bitmask().alias("bit"),
        F.explode(trigrams).alias("trigram"),
    )
    return trigrams_df.groupBy("trigram", "block").agg(F.bit_or("bit").alias("bitmap"))


def search(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return ``block, candidates`` for blocks with any candidate, as a struct of one document bitmap per query."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap"))).alias(
        "postings"
    )
    blocks_df = (
        index.where(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings)
    )
    bitmaps = (
        query.documents(F.col("postings")).alias(name)
        for name, query in queries.items()
    )
    candidates_df = blocks_df.select("block", F.struct(*bitmaps).alias("candidates"))
    return candidates_df.where(
        reduce(lambda a, b: a | b, (F.col("candidates")[name] != 0 for name in queries))
    )


def doc_id_block() -> Column:
    """Return the index block that contains ``doc_id``."""
    return F.shiftright(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)), _BLOCK_BITS
    )


def doc_id_bitmask() -> Column:
    """Return the bitmask for ``doc_id`` within its block's bitmaps."""
    return F.expr(
        f"shiftleft(1L, int(coalesce(bigint(doc_id), 0) & {2**_BLOCK_BITS - 1}))"
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Analyse a concatenation: take the cross product of exact strings while it is small, else AND the queries."""
    exact_strings, required, is_exact = frozenset({""}), [], True
    for match_info in map(_analyse_node, nodes):
        if isinstance(match_info, TrigramQuery):
            required += [_to_query(exact_strings), match_info]
            exact_strings, is_exact = frozenset({""}), False
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            required.append(_to_query(exact_strings))
            exact_strings, is_exact = match_info, False
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in match_info
            )
    return exact_strings if is_exact else _all_of([*required, _to_query(exact_strings)])


def _analyse_node(node: tuple) -> _MatchInfo:
    match node[0].name, node[1]:
        case "LITERAL", code:
            return _analyse_char_class([code])
        case "IN", members if all(
            kind.name in ("LITERAL", "RANGE") for kind, _ in members
        ):
            ranges = [
                (value, value) if kind.name == "LITERAL" else value
                for kind, value in members
            ]
            return _analyse_char_class(
                [code for first, last in ranges for code in range(first, last + 1)]
            )
        case "SUBPATTERN", (_, _, _, subpattern):
            return _analyse_sequence(subpattern)
        case "BRANCH", (_, branches):
            alternatives = [_analyse_sequence(branch) for branch in branches]
            if all(isinstance(alternative, frozenset) for alternative in alternatives):
                return frozenset().union(*alternatives)
            return _any_of(map(_to_query, alternatives))
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            subpattern,
        ):
            if (min_count, max_count) == (0, 1) and isinstance(
                subpattern_info := _analyse_sequence(subpattern), frozenset
            ):
                return subpattern_info | {""}
            repeated_info = _analyse_sequence(list(subpattern) * min(min_count, 3))
            return (
                repeated_info
                if min_count == max_count <= 3
                else _to_query(repeated_info)
            )
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return frozenset({""})
    return MATCH_ALL


def _analyse_char_class(code_points: list[int]) -> _MatchInfo:
    """Return the lower-cased characters of a class, or ``MATCH_ALL`` if it is too large or not all ASCII.

    Outside ASCII, lower-casing depends on the neighbouring characters, so it cannot be used to filter safely.
    """
    chars = frozenset(chr(code).lower() for code in code_points)
    return (
        chars
        if max(code_points) < 128 and len(chars) <= _MAX_EXACT_STRINGS
        else MATCH_ALL
    )


def _to_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(known)
    )


def _all_of(terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = tuple(dict.fromkeys(queries))
    return MATCH_ALL if MATCH_ALL in alternatives else TrigramQuery(False, alternatives)


def _build_trie_pattern(sorted_strings: list[str]) -> str:
    """Build a regex for sorted, equal-length ASCII strings that tests each common prefix only once."""
    if not sorted_strings or not sorted_strings[0]:
        return "" if sorted_strings else "(?!)"
    by_first_char = groupby(sorted_strings, key=lambda text: text[0])
    alternatives = [
        f"\\x{ord(char):02x}{_build_trie_pattern([text[1:] for text in texts])}"
        for char, texts in by_first_char
    ]
    return (
        alternatives[0] if len(alternatives) == 1 else f"(?:{'|'.join(alternatives)})"
    )
