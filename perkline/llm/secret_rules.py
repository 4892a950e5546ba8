"""Regex rules for secret detection."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex whose leftmost, non-overlapping matches must be non-empty.

    Capture group ``group`` holds the secret and must end where the match ends. Matches whose secret is
    shorter than ``min_length`` are dropped. A finding covers only the secret, unless ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule definition that changes with any field except ``kind``."""
        scope_prefix = "whole " if self.whole_match else ""
        return hashlib.sha256(
            f"{scope_prefix}{self.group} {self.min_length} {self.pattern}".encode()
        ).hexdigest()[:16]


# Assignments to credential keywords, AWS access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of some widely used credentials.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule(
        "jwt",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{16,}",
    ),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
)

ALL_RULES = (*BASE_RULES, *FORMAT_RULES)
