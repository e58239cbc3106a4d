"""URL allowlist and blocklist matching with a broadcast trie.

The trie is keyed by host labels from right to left, then by path segments. A lookup traverses the
URL once, so its cost does not depend on the number of rules.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, regexp_extract

from cardloom.llm.expressions import ascii_lower
from cardloom.llm.workers import with_arrow_columns

ALLOW, BLOCK = "allow", "block"
# Every Python worker holds the trie in memory, so rule lists larger than this are rejected.
MAX_RULE_CHARACTERS = 20_000_000

_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"


class Rule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains with the path prefix `path`."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def precedence(self) -> tuple[int, int, bool]:
        """Return a sort key that prefers longer rules, then longer hosts, then block over allow."""
        return len(self.name), len(self.host), self.verdict == BLOCK


@dataclass(slots=True)
class _PathNode:
    segments: dict[str, "_PathNode"] = field(default_factory=dict)
    # A rule's last segment matches as a prefix of the URL's segment, so these are keyed by length.
    endings: dict[int, dict[str, Rule]] = field(default_factory=dict)

    def fitting(self, segments: Sequence[str]) -> Iterator[Rule]:
        node = self
        for segment in segments:
            for length, rules in node.endings.items():
                if rule := rules.get(segment[:length]):
                    yield rule
            if (node := node.segments.get(segment)) is None:
                return


@dataclass(slots=True)
class RuleTrie:
    """A trie node with one host's rules in `paths` and its subdomain nodes in `labels`."""

    labels: dict[str, "RuleTrie"] = field(default_factory=dict)
    paths: _PathNode | None = None

    def add(self, rule: Rule) -> None:
        host = self
        for label in reversed(rule.host.encode().lower().decode().split(".")):
            host = host.labels.setdefault(label, RuleTrie())
        node = host.paths = host.paths or _PathNode()
        *segments, last_segment = rule.path.split("/")
        for segment in segments:
            node = node.segments.setdefault(segment, _PathNode())
        rules = node.endings.setdefault(len(last_segment), {})
        rules[last_segment] = max(
            rule, rules.get(last_segment, rule), key=Rule.precedence
        )

    def match(self, host: str, path: str) -> Rule | None:
        """Return the matching rule with the highest precedence, or None if no rule matches."""
        node = self
        segments = path.split("/")
        matches = []
        for label in reversed(host.split(".")):
            if (node := node.labels.get(label)) is None:
                break
            if node.paths:
                matches.extend(node.paths.fitting(segments))
        return max(matches, key=Rule.precedence, default=None)


def build_trie(rules: Iterable[Rule]) -> RuleTrie:
    trie, total_chars = RuleTrie(), 0
    for rule in rules:
        if (
            rule.verdict not in (ALLOW, BLOCK)
            or not rule.host
            or rule.path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"A rule allows or blocks a host, and a path that starts at /: {rule}"
            )
        if (total_chars := total_chars + len(rule.name)) > MAX_RULE_CHARACTERS:
            raise ValueError(
                f"Rules of over {MAX_RULE_CHARACTERS:,} characters can't be broadcast"
            )
        trie.add(rule)
    return trie


def classify_urls(
    pages: DataFrame, rules: Iterable[Rule], default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the best matching `rule` and its `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased, and the
    path from there to a `?` or `#`. Both are empty for a null URL or one without `://`. If no rule
    matches, `rule` is null and the verdict is `default`. Duplicate rows are preserved.
    """
    trie_bc = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def look_up(hosts: pa.Array, paths: pa.Array) -> list[pa.Array]:
        matches = list(map(trie_bc.value.match, hosts.to_pylist(), paths.to_pylist()))
        return [
            pa.array([rule and rule.name for rule in matches], pa.string()),
            pa.array(
                [rule.verdict if rule else default for rule in matches], pa.string()
            ),
        ]

    url = make_valid_utf8(coalesce("url", lit("")))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    inputs = [col("host"), col("path")]
    return with_arrow_columns(parsed, look_up, inputs, "rule string, verdict string")
