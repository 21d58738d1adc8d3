"""Allow-list masking: a policy lists every output column, and all other columns are dropped.

Masking gives no formal anonymity guarantee: a rare combination of city and provider can still re-identify a person.
`maskline.privacy` measures that risk and releases generalized rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskline.functions.ages import age_group, is_birthday
from maskline.functions.evaluation import concealed
from maskline.functions.text import digits, email_provider, sha256_hex, normalize_email
from maskline.operators.validation import has_keys
from maskline.schemas import ATTRIBUTES, MASK, PERSON_COLUMNS


@dataclass(frozen=True)
class Rule:
    """A rule for deriving one output column.

    `source` is the input column and defaults to the output column's name. `size` is the width of an 'age_band' in
    years, or the number of characters that a 'prefix' keeps.
    """

    action: str
    source: str | None = None
    size: int | None = None

    def __post_init__(self):
        if self.action not in _ACTIONS:
            raise ValueError(
                f"Unknown masking action {self.action!r}; choose from {', '.join(_ACTIONS)}"
            )
        if self.action in ("age_band", "prefix") and (self.size or 0) < 1:
            raise ValueError(
                f"The masking action {self.action!r} needs a size of 1 or more"
            )


@dataclass(frozen=True)
class Policy:
    """Masking rules in output column order, the reference year for ages, and the tokenization secret."""

    rules: Mapping[str, Rule]
    year: int | None = None
    secret: str | None = field(default=None, repr=False)

    def __post_init__(self):
        actions = {rule.action for rule in self.rules.values()}
        if not self.secret and any(action.endswith("token") for action in actions):
            raise ValueError("A policy with tokens needs a secret")
        if self.year is None and "age_band" in actions:
            raise ValueError("A policy with age bands needs a year")


def masked_email(provider: Column) -> Column:
    """Build an email address from a masked local part and `provider`."""
    return F.concat(F.lit(f"{MASK}@"), provider)


def _tokenize(value: Column, policy: Policy) -> Column:
    """Hash `value` with the policy's secret. Tokens are deterministic per secret, so masked tables stay joinable."""
    return sha256_hex(F.concat(concealed(f"{policy.secret}:"), value))


_ACTIONS: dict[str, Callable[[Column, Rule, Policy], Column]] = {
    "suppress": lambda value, rule, policy: F.lit(MASK),
    "keep": lambda value, rule, policy: value,
    "prefix": lambda value, rule, policy: F.concat(
        F.substring(value, 1, rule.size), F.lit("***")
    ),
    "age_band": lambda value, rule, policy: age_group(value, policy.year, rule.size),
    "provider": lambda value, rule, policy: email_provider(value),
    "masked_email": lambda value, rule, policy: masked_email(email_provider(value)),
    "token": lambda value, rule, policy: _tokenize(value.cast("string"), policy),
    "email_token": lambda value, rule, policy: _tokenize(
        normalize_email(value), policy
    ),
    "phone_token": lambda value, rule, policy: _tokenize(
        F.nullif(digits(value), F.lit("")), policy
    ),
}


def build_masking_expressions(policy: Policy) -> dict[str, Column]:
    """Return the masking expression for each output column of the policy."""
    return {
        name: _ACTIONS[rule.action](F.col(rule.source or name), rule, policy)
        for name, rule in policy.rules.items()
    }


def apply_policy(
    df: DataFrame, policy: Policy, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Mask every record, returning `passthrough_cols` and the policy's output columns."""
    return df.select(
        *passthrough_cols,
        *(
            value.alias(name)
            for name, value in build_masking_expressions(policy).items()
        ),
    )


def build_attribute_policy(year: int) -> Policy:
    """Build the policy that derives the persons table's attributes from a decoded record."""
    rules = {
        "city": Rule("keep"),
        "country": Rule("keep"),
        "age_group": Rule("age_band", "birthday", 10),
        "email_provider": Rule("provider", "email"),
    }
    return Policy(rules, year)


def extract_typed_attributes(
    typed_df: DataFrame, year: int, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Extract the attributes from typed records.

    The age band is null for an invalid birthday, and the lower-cased provider is null for an invalid email.
    """
    flat_fields = {
        "city": F.col("address.city"),
        "country": F.col("address.country"),
        "email": normalize_email(F.col("email")),
    }
    return apply_policy(
        typed_df.withColumns(flat_fields),
        build_attribute_policy(year),
        passthrough_cols,
    )


def to_person_rows(
    attributes_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Expand the four attributes to the 19 stored columns. Jobs do this last to minimize shuffle size."""
    visible_fields = {
        "email": masked_email(F.col("email_provider")),
        **{name: F.col(name) for name in ATTRIBUTES},
    }
    mask = F.lit(MASK)
    return attributes_df.select(
        *passthrough_cols,
        *(visible_fields.get(name, mask).alias(name) for name in PERSON_COLUMNS),
    )


def anonymize(
    decoded_df: DataFrame, year: int, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Mask decoded records that have not been validated, dropping only those that cannot be masked."""
    is_maskable = (
        is_birthday(F.col("birthday"))
        & F.col("email").contains("@")
        & has_keys("address_has", ["city", "country"])
    )
    return to_person_rows(
        apply_policy(
            decoded_df.filter(is_maskable),
            build_attribute_policy(year),
            passthrough_cols,
        ),
        passthrough_cols,
    )
