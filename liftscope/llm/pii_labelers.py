"""PII definitions: patterns that generate candidate spans, and the weak labelers that vote on them.

Conditions are Spark SQL expressions over a match ``m``. Patterns use possessive quantifiers and anchor at
the start of a token, so that very long words or numbers match in linear time without a stack overflow.
"""

from __future__ import annotations

from dataclasses import dataclass

from liftscope.functions.sql import text

# Assumed accuracy of each labeler before fitting on the corpus.
PRIOR_ACCURACY = {
    "shape": 0.75,
    "checksum": 0.95,
    "gazetteer": 0.8,
    "context": 0.85,
    "boundary": 0.9,
}
CONTEXT_CHARS = 40

# Gazetteers: common names, titles, street suffixes, public email providers and access key prefixes.
GIVEN_NAMES = """Ahmed Alejandro Alice Amanda Ana Andrea Andreas Andrew Anna Anne Anthony Antonio Barbara Brian
    Camille Carlos Carmen Catherine Charles Christian Christopher Claire Claudia Daniel David Diego Elena
    Elizabeth Emily Emma Eric Fatima Francisco François George Hannah Hans Helen Isabel Isabelle Jacques James
    Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Kevin Klaus Laura Linda Lisa Luis
    Manuel Margaret Maria María Marie Mary Matthew Michael Michel Miguel Mohammed Monika Nancy Nathalie Nicolas
    Olivia Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Priya Richard Robert Sabine Sandra Sarah Sophie
    Stefan Steven Susan Thomas Ursula Wei William Wolfgang"""
SURNAMES = """Anderson Becker Bernard Brown Chen Clark Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García
    Gómez González Harris Hernández Hoffmann Jackson Johnson Jones Khan Kim Kumar Laurent Lee Lefebvre Leroy
    Lewis López Martin Martínez Meyer Miller Moore Moreau Müller Nguyen Patel Pérez Robinson Rodríguez Rossi
    Sánchez Schmidt Schneider Schulz Silva Singh Smith Taylor Thompson Wagner Walker Wang Weber Williams Wilson"""
TITLES = (
    "Dear Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Mx Prof Señor Señora Sr Sra"
)
NON_PERSON_WORDS = """Airport Avenue Bank Bridge Center Church College Company Customer Foundation Hall Hospital Inc
    Institute Library Ltd Madam Museum Park Reader Road School Sir Square Station Street Team University"""
STREET_SUFFIXES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way"
EMAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud orange outlook proton protonmail web yahoo yandex"
)
KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"

SECRET_KEYWORDS = "password|passwd|passwort|pwd|secret|token|api[_-]?key|access[_-]?key"
NON_PII_KEYWORDS = (
    "build|invoice|isbn|item|model|order|release|serial|sku|ticket|tracking|version"
)
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CAPITALISED = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
DIGITS = "regexp_replace(m.value, '[^0-9]', '')"


def one_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def like(pattern: str, subject: str = "m.value") -> str:
    return f"({subject} RLIKE {text(pattern)})"


def _preceded_by(keywords: str) -> str:
    """Build a predicate that checks for a keyword before the match, with at most two short words in between."""
    gap_pattern = r"(?:\P{L}{1,3}\p{L}{1,7}){0,2}[^\p{L}\p{N}]{0,5}"
    return like(
        rf"(?iu)(?<!\p{{L}})(?:{keywords}){gap_pattern}\z",
        f"right(m.before, {CONTEXT_CHARS})",
    )


def _passes_luhn(min_digits: int, max_digits: int) -> str:
    doubled = "IF(i % 2 = 0, INT(digit), INT(digit) * 2 - IF(digit > '4', 9, 0))"
    total = f"aggregate(transform(split(reverse({DIGITS}), ''), (digit, i) -> {doubled}), 0, (sum, n) -> sum + n)"
    return f"IF(length({DIGITS}) >= {min_digits} AND length({DIGITS}) <= {max_digits}, {total} % 10 = 0, false)"


def _passes_mod_97() -> str:
    rotated = "split(replace(substring(m.value, 5) || left(m.value, 4), ' ', ''), '')"
    step = "IF(c <= '9', rest * 10 + ascii(c) - 48, rest * 100 + ascii(c) - 55) % 97"
    return f"aggregate({rotated}, 0, (rest, c) -> {step}) = 1"


IS_IPV4 = like(rf"^(?:{OCTET}\.){{3}}{OCTET}$")


@dataclass(frozen=True)
class PatternMatcher:
    """A regex ``pattern`` with a cheap prefilter on the text (``gate``) and a filter on its matches (``accepts``)."""

    pattern: str
    gate: str = "has_digit"
    accepts: str = "true"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII. ``base`` matches are always PII; ``proposers`` generate candidates.

    Labelers vote for or against a candidate based on its ``shape``, its ``checksum``, a ``known`` or
    ``harmless`` substring, and a preceding ``cue`` or non-PII keyword. A candidate that is part of a longer
    token gets a negative vote. If ``needs_cue`` is set, a missing cue also gets a negative vote.
    """

    name: str
    proposers: tuple[PatternMatcher, ...]
    cue: str
    base: PatternMatcher | None = None
    shape: str | None = None
    checksum: str = "CAST(NULL AS BOOLEAN)"
    known: str | None = None
    harmless: str | None = None
    needs_cue: bool = False

    def votes(self) -> dict[str, str]:
        """Return the SQL for each labeler's vote on ``m``: 1 for PII, -1 for non-PII, 0 to abstain."""
        has_cue = _preceded_by(self.cue)
        has_non_pii_cue = _preceded_by(NON_PII_KEYWORDS)
        is_known, is_harmless = (
            like(pattern) if pattern else "false"
            for pattern in (self.known, self.harmless)
        )
        starts_mid_token = like(
            r"(?:[\p{L}\p{N}_]|\p{N}[.,/-])\z", "right(m.before, 2)"
        )
        ends_mid_token = like(r"^(?:[\p{L}\p{N}_]|[.,/-]\p{N})", "left(m.after, 2)")
        return {
            "shape": f"IF({like(f'^(?:{self.shape})$')}, 1, -1)" if self.shape else "0",
            "checksum": f"coalesce(2 * INT({self.checksum}) - 1, 0)",
            "gazetteer": f"CASE WHEN {is_harmless} THEN -1 WHEN {is_known} THEN 1 ELSE 0 END",
            "context": f"CASE WHEN {has_cue} THEN 1 WHEN {'true' if self.needs_cue else has_non_pii_cue} THEN -1 ELSE 0 END",
            "boundary": f"IF({starts_mid_token} OR {ends_mid_token}, -1, 0)",
        }


PII_KINDS = (
    PiiKind(
        "email",
        base=PatternMatcher(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            gate="contains(content, '@')",
        ),
        proposers=(
            PatternMatcher(
                r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++(?:@| ?\[at\] ?| ?\(at\) ?)"
                r"[\p{L}0-9-]++(?:(?:\.| ?\[dot\] ?| ?\(dot\) ?)[\p{L}0-9-]++)++",
                gate="contains(content, '@') OR contains(content, '[at]') OR contains(content, '(at)')",
            ),
        ),
        shape=r"[\p{L}0-9].{2,250}\P{L}\p{L}{2,12}",
        known=rf"(?i)[@\]) ]{one_of(EMAIL_PROVIDERS)}\b",
        harmless=r"(?i)^(?:no-?reply|postmaster|webmaster)\b|\.(?:gif|jpe?g|png|svg)$",
        cue="e-?mail|mailto|contact|write|kontakt|courriel|correo",
    ),
    PiiKind(
        "ip",
        base=PatternMatcher(
            r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", accepts=IS_IPV4
        ),
        proposers=(
            PatternMatcher(
                r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+",
                gate="has_digit AND contains(content, ':')",
            ),
        ),
        shape=r"\w{4}(?::\w+){7}|\w{4}(?::\w+)*::\w+(?::\w+)*",
        known="^2[0-9a-cA-C]{2}[0-9a-fA-F]:",
        harmless="(?i)^(?:fe80|ff0.):",
        cue="ip|ipv6|address|host|client",
    ),
    PiiKind(
        "card",
        base=PatternMatcher(r"[0-9](?:[\x20-]?[0-9])++", accepts=_passes_luhn(16, 19)),
        proposers=(
            PatternMatcher(
                r"(?<![0-9])[0-9]{4}"
                r"(?:[0-9]{9,15}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9])"
            ),
        ),
        shape=r"[2-6](?:[ -]?[0-9]){15,18}|3[47](?:[ -]?[0-9]){13}|3[068](?:[ -]?[0-9]){12}",
        checksum=_passes_luhn(13, 19),
        harmless=r"^[01789]|^([0-9])(?:[ -]?\1)+$",
        cue="card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
    ),
    PiiKind(
        "phone",
        base=PatternMatcher(
            r"\+[0-9][\x20().0-9-]+[0-9]", accepts=like("^[0-9]{8,15}$", DIGITS)
        ),
        proposers=(
            PatternMatcher(
                r"(?=[+(0-9])(?<![0-9])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
                r"|0[1-9](?:[ .][0-9]{2}){4}|0[1-9][0-9]{1,3}[ /-][0-9]{3,4} ?[0-9]{3,4}|[0-9]{9,11}+(?![0-9]))"
            ),
        ),
        shape=r"\+.*|\(.*|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[0-9]+[ ./-].*",
        known=r"^\+",
        harmless=r"^\(?8(?:00|33|44|55|66|77|88)\b",
        cue="call|phone|telephone|tel|mobile|cell|fax|telefon|téléphone|teléfono",
    ),
    PiiKind(
        "ssn",
        proposers=(PatternMatcher(r"(?<![0-9])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}"),),
        shape="[0-9-]+",
        checksum=f"IF({like('^(?:000|666|9)|^....00|0000$')}, false, NULL)",
        cue="ssn|social security",
    ),
    PiiKind(
        "iban",
        proposers=(
            PatternMatcher(
                r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3}+)?"
            ),
        ),
        checksum=_passes_mod_97(),
        harmless=r"^(?!AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|RO|SE|TR)",
        cue="iban|account|konto|compte|cuenta",
    ),
    PiiKind(
        "secret",
        proposers=(
            PatternMatcher(
                rf"(?<=[=:] ?[\"']?)(?<=(?i:{SECRET_KEYWORDS})[\"']? ?[=:] ?[\"']?)[^\s\"',;]{{5,}}[^\s\"',;.]",
                gate="contains(content, '=') OR contains(content, ':')",
            ),
            PatternMatcher(
                rf"(?=[Agsx])(?<![\w-]){one_of(KEY_PREFIXES)}[\w-]{{16,}}+",
                gate=" OR ".join(
                    f"contains(content, '{part}')" for part in ("_", "-", "IA", "Iza")
                ),
            ),
        ),
        shape=r"(?=.*\p{L})(?=.*[0-9]).{8,}|[A-Z]{20}",
        known=f"^{one_of(KEY_PREFIXES)}",
        harmless=r"(?i)^[$<{%\[]|[(]|changeme|example|placeholder|required|your|xxxx|\*\*\*",
        cue=f"{SECRET_KEYWORDS}|bearer",
    ),
    PiiKind(
        "name",
        proposers=(
            PatternMatcher(
                rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?=\p{{L}}++ \p{{Lu}})(?!{one_of(TITLES)} )"
                rf"(?:{one_of(GIVEN_NAMES)}(?: \p{{Lu}}\.)?(?: {CAPITALISED}){{1,2}}+"
                rf"|{CAPITALISED} {one_of(SURNAMES)}\b)"
                rf"|(?<=\b{one_of(TITLES)}\.? |name is )(?!{one_of(TITLES)}\b){CAPITALISED}(?: {CAPITALISED})?)",
                gate="true",
            ),
        ),
        known=rf"^{one_of(GIVEN_NAMES)}\b|\b{one_of(SURNAMES)}$",
        harmless=rf"\b{one_of(NON_PERSON_WORDS)}\b|^(?:The|Saint|San) ",
        cue=f"{one_of(TITLES)}|name|signed|regards|sincerely",
    ),
    PiiKind(
        "address",
        proposers=(
            PatternMatcher(
                rf"(?=[0-9\p{{Lu}}])(?<![\p{{L}}0-9])(?:[0-9]{{1,5}}+(?: {CAPITALISED}){{1,3}} {one_of(STREET_SUFFIXES)}\b"
                rf"|[0-9]{{1,4}}+,? (?:rue|avenue|boulevard)(?: de| du| des| la){{0,2}}(?: {CAPITALISED}){{1,3}}+"
                rf"|(?:\p{{Lu}}\p{{Ll}}{{2,30}}(?:straße|strasse|weg|gasse|allee)|Calle(?: {CAPITALISED}){{1,3}}+,?)"
                r" [0-9]{1,4}+)"
            ),
        ),
        known=r"(?i)street|avenue|road|boulevard|lane|drive|\b(?:st|ave|rd|blvd|rue|calle)\b|stra(?:ß|ss)e|gasse",
        cue="address|lives?|resides?|ship|adresse|anschrift|wohnt|dirección",
    ),
    PiiKind(
        "birthdate",
        proposers=(
            PatternMatcher(
                r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\1[0-9]{4})"
            ),
        ),
        cue="born|birth|birthday|dob|geboren|geburtsdatum|née?|naissance|nacimiento",
        needs_cue=True,
    ),
)
