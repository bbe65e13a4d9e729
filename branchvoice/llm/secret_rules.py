"""Regular expression rules for secret detection."""

import hashlib
import json
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A detection rule based on a Java regular expression that must not match the empty string.

    Leftmost non-overlapping matches are reported if their capture `group` has at least `min_length`
    characters. Every match must contain `marker`, so texts without it are skipped.
    """

    kind: str
    pattern: str
    marker: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A version id hashed from all fields, so an edited rule is rerun on every blob."""
        digest = hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()
        return f"{self.kind}@{digest[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", "AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials identifiable by their published formats.
FORMAT_RULES = (
    SecretRule(
        "private-key",
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----",
        "-----BEGIN ",
    ),
    SecretRule("url-password", r"://[^\s/:@]{1,128}:[^\s/@]{3,128}@", "://"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*", "Bearer "),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", ".eyJ"),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}", "_"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}", "glpat-"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}", "k_live_"),
    SecretRule("google", r"\bAIza[\w-]{35}", "AIza"),
)

RULES = BASE_RULES + FORMAT_RULES
