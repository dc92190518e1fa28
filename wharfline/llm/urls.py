"""URL filtering with a bit-parallel wildcard automaton (Shift-And, after Baeza-Yates and Gonnet, 1992).

Each rule compiles to a chain of states, one per character, and all chains are packed into one bit vector of 64-bit
words. Each input byte advances every chain at once with a shift, a mask of the states that the byte can enter, and a
mask of the wildcard states that self-loop on it. Matching takes O(URL length * word count), regardless of the patterns.
Spark parses the URLs and each task matches them in vectorized batches, without a shuffle.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.llm.batches import from_binary, ship_library
from wharfline.llm.frames import ascii_lower, sanitize_text, with_struct_fields

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_GLOB_TOKEN_PATTERN = re.compile(r"\[[^\]]+\]|.", re.DOTALL)
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_ALL_BYTES = frozenset(range(256))
_CONTINUATION_BYTES = frozenset(range(0x80, 0xC0))
_WORDS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class UrlRule:
    """Matches a host and its subdomains if the path starts with `path` and any query parameter starts with `query`.

    Each component is a glob: `*` matches any sequence of characters within that component, `?` matches one character,
    and `[a-z_]` is an ASCII character class. A trailing `$` anchors `path` to the end of the path. If several rules
    match, the highest `priority` takes precedence, then the longest rule, then the first listed.
    """

    verdict: str
    host: str
    path: str = ""
    query: str = ""
    priority: int = 0

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"a rule needs the verdict allow or block, a host, and a path that starts with /: {self}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path + (self.query and f"?{self.query}")


# Pages without prose content: account forms, shopping carts, session links and downloads.
NON_CONTENT_RULES = (
    *(
        UrlRule(BLOCK, "*", f"/{page}", priority=-1)
        for page in ("wp-admin/", "wp-login.php", "cgi-bin/", "cdn-cgi/")
    ),
    *(
        UrlRule(BLOCK, "*", f"/{page}$", priority=-1)
        for page in ("login", "logout", "signup", "cart", "checkout")
    ),
    *(
        UrlRule(BLOCK, "*", f"/*.{ext}$", priority=-1)
        for ext in ("exe", "apk", "zip", "iso", "mp[34]", "css", "js")
    ),
    *(
        UrlRule(BLOCK, "*", query=f"{name}=", priority=-1)
        for name in ("PHPSESSID", "sessionid", "add-to-cart")
    ),
    *(
        UrlRule(BLOCK, host, priority=-1)
        for host in ("ads.*.*", "ads[0-9].*.*", "adserver*.*.*")
    ),
)


class WildcardAutomaton:
    """Rules compiled to bitmasks. Input has the canonical form `.<host>#<path>#&<query>`, as no component has a `#`."""

    def __init__(self, rules: Sequence[UrlRule]):
        self.rules = sorted(rules, key=lambda rule: (-rule.priority, -len(rule.name)))
        chains = [_build_state_transitions(rule) for rule in self.rules]
        chain_ends = np.cumsum([len(chain) for chain in chains], dtype=np.int64)
        self.words = int(chain_ends[-1]) // 64 + 1 if chains else 1
        self._enter, self._stay = np.zeros((2, 256, self.words), np.uint64)
        for state_index, (entry_bytes, loop_bytes) in enumerate(
            state for chain in chains for state in chain
        ):
            self._enter[list(entry_bytes), state_index // 64] |= np.uint64(
                1 << state_index % 64
            )
            self._stay[list(loop_bytes), state_index // 64] |= np.uint64(
                1 << state_index % 64
            )
        self._last_states = chain_ends - 1
        self._initial, self._final = self._mask(
            np.append(0, chain_ends)[:-1]
        ), self._mask(self._last_states)

    def best_rules(self, urls: pa.Array) -> np.ndarray:
        """Return the index in `rules` of each canonical URL's best match, or `len(rules)` if no rule matches."""
        data, offsets = from_binary(urls, np.uint8)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        batch_size = max(_WORDS_PER_BATCH // self.words, 1)
        rule_indices = np.zeros(len(urls), np.int64)
        for start in range(0, len(urls), batch_size):
            rows = longest_first[start : start + batch_size]
            rule_indices[rows] = self._winners(
                self._run(data, offsets[rows], lengths[rows])
            )
        return rule_indices

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the states after reading each URL. URLs must be sorted longest first, so active rows form a prefix."""
        states = np.tile(self._initial, (len(starts), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            active = states[:num_active]
            byte = data[starts[:num_active] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active &= self._stay[byte]
            active |= shifted & self._enter[byte]
        return states

    def _winners(self, states: np.ndarray) -> np.ndarray:
        """Return the rule index of each row's lowest active accepting state, as chains are ordered by precedence."""
        accepted = states & self._final
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(states)), word_index]
        lowest_state = 64 * word_index + np.bitwise_count(~bits & bits - 1)
        return np.where(
            bits != 0, np.searchsorted(self._last_states, lowest_state), len(self.rules)
        )

    def _mask(self, states: np.ndarray) -> np.ndarray:
        return np.packbits(
            np.isin(np.arange(64 * self.words), states), bitorder="little"
        ).view("<u8")


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    url: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` name and `verdict` (null and `default` if no rule matches).

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path runs from there
    to the next `?` or `#`. Both are empty if the URL is null or has no `://`. Long URLs are not truncated.
    Rows are evaluated independently, including duplicates, and existing columns with the output names are replaced.
    The broadcast masks take 64 bytes per rule character.
    """
    ship_library(pages.sparkSession)
    automaton = WildcardAutomaton(rules)
    outcomes = [
        *((rule.name, rule.verdict) for rule in automaton.rules),
        (None, default),
    ]
    outcome_array = pa.array(
        outcomes, pa.struct({"rule": pa.string(), "verdict": pa.string()})
    )
    rules_broadcast = pages.sparkSession.sparkContext.broadcast(
        (automaton, outcome_array)
    )

    @F.arrow_udf("rule string, verdict string")
    def find_best_rule(canonical_urls: pa.Array) -> pa.Array:
        matcher, outcome_lookup = rules_broadcast.value
        return outcome_lookup.take(matcher.best_rules(canonical_urls))

    host, path, query = (
        F.regexp_extract(sanitize_text(url), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    best_match = find_best_rule(
        F.concat(F.lit("."), ascii_lower(host), F.lit("#"), path, F.lit("#&"), query)
    )
    fields = {
        "host": ascii_lower(host),
        "path": path,
        "rule": best_match["rule"],
        "verdict": best_match["verdict"],
    }
    return with_struct_fields(
        pages, F.struct(*(value.alias(name) for name, value in fields.items()))
    )


def _build_state_transitions(
    rule: UrlRule,
) -> list[tuple[frozenset[int], frozenset[int]]]:
    """Return the entry bytes and self-loop bytes for each state of a rule. The initial state has no entry bytes."""
    path = rule.path.removesuffix("$") if rule.path.endswith("$") else f"{rule.path}*"
    segments = [
        (f"*.{rule.host.translate(_ASCII_LOWER_TABLE)}#{path}#*&", b"#"),
        (rule.query, b"&"),
        ("*", b""),
    ]
    states = [(frozenset[int](), frozenset[int]())]
    for glob, delimiters in segments:
        allowed_bytes = _ALL_BYTES - set(delimiters)
        for token in _GLOB_TOKEN_PATTERN.findall(glob):
            if token == "*":
                states[-1] = states[-1][0], states[-1][1] | allowed_bytes
            elif token == "?":
                states.append(
                    (allowed_bytes - _CONTINUATION_BYTES, _CONTINUATION_BYTES)
                )
            elif len(token) > 1:
                states.append(
                    (
                        frozenset(_expand_character_class(token[1:-1])) & allowed_bytes,
                        frozenset(),
                    )
                )
            else:
                states += [(frozenset([byte]), frozenset()) for byte in token.encode()]
    return states


def _expand_character_class(char_class: str) -> list[int]:
    ranges = re.findall(rb"(.)(?:-(.))?", char_class.encode("ascii"), re.DOTALL)
    return [
        byte
        for first, last in ranges
        for byte in range(ord(first), ord(last or first) + 1)
    ]
