"""Regex rules for secret scanning. A rule's version changes whenever its definition does."""

import hashlib
import re
from dataclasses import dataclass

from barwright.session import pickle_module_by_value

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class Rule:
    """An ASCII regex for one kind of secret, with a minimum length for its capture ``group``."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """The rule's kind and a digest of every field that affects matching."""
        definition = repr((self.pattern, self.min_length, self.group)).encode()
        return f"{self.kind}@{hashlib.sha256(definition).hexdigest()[:12]}"

    def spans_in(self, text: str) -> list[tuple[int, int]]:
        """Return leftmost non-overlapping spans. Matches that are too short are not retried."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


# Three generic patterns, followed by the published formats of widely used credentials.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,12}PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)
