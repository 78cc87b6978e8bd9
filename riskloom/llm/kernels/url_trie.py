"""A trie of URL rules, keyed by host labels in reverse order followed by path segments."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

_ROOT_NODE = 0


class Match(NamedTuple):
    """A matching rule. Matches compare as tuples, and the greatest takes precedence."""

    length: int
    host_length: int
    verdict: str
    rule: str


class RuleTrie:
    """A trie with integer node IDs. Path edges are prefixed with a slash so they cannot collide with host labels."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._children: dict[tuple[int, str], int] = {}
        # The text after a rule's last slash may be a partial segment, so it is stored separately from the edges.
        self._endings: dict[tuple[int, str], Match] = {}
        for verdict, host, path in rules:
            *segments, tail = path.split("/")
            node = _ROOT_NODE
            for edge in [
                *reversed(host.split(".")),
                *(f"/{segment}" for segment in segments),
            ]:
                node = self._children.setdefault((node, edge), len(self._children) + 1)
            match = Match(len(host + path), len(host), verdict, host + path)
            self._endings[node, tail] = max(
                match, self._endings.get((node, tail), match)
            )
        self._ending_lengths = {len(tail) for _, tail in self._endings}

    def longest_match(self, host: str, path: str) -> Match | None:
        """Return the longest matching rule, or ``None`` if no rule matches."""
        return max(self._matches(host, path.split("/")), default=None)

    def _matches(self, host: str, segments: list[str]) -> Iterator[Match]:
        host_node = _ROOT_NODE
        for label in reversed(host.split(".")):
            if (host_node := self._children.get((host_node, label))) is None:
                return
            node = host_node
            for segment in segments:
                for length in self._ending_lengths:
                    if match := self._endings.get((node, segment[:length])):
                        yield match
                if (node := self._children.get((node, f"/{segment}"))) is None:
                    break
