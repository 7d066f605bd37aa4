"""Signatures of well-known licences, in priority order.

A pattern is a regular expression matched against a text's lower-cased words joined by single spaces, so
``GPL-2.0`` is normalised to ``gpl 2 0``. Each pattern has exactly one upper-case word, its keyword. Every
match contains the keyword, so it is used to prefilter texts. ``...`` matches up to twelve arbitrary words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

KEYWORD = re.compile(r"\b[0-9]*[A-Z][A-Z0-9]*\b")
WORD_GAP_PATTERN = "(?: [^ ]++){0,12}? "


@dataclass(frozen=True)
class Signature:
    """A licence detection rule. ``base`` matches are always reported; others may be suppressed by an overlap."""

    label: str
    pattern: str
    confidence: float
    base: bool = False

    def __post_init__(self) -> None:
        if len(KEYWORD.findall(self.pattern)) != 1:
            raise ValueError(
                f"A pattern needs exactly one keyword in capitals: {self.pattern}"
            )

    @property
    def keyword(self) -> str:
        return KEYWORD.search(self.pattern)[0].lower()

    @property
    def regex(self) -> str:
        return f"(?<![^ ])(?:{self.pattern.lower().replace(' ... ', WORD_GAP_PATTERN)})(?![^ ])"


BASE_PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "APACHE license version 2"),
    ("cc-by-nc", "cc by NC"),
)

# Phrases from the licence texts and their standard notices.
LICENSE_TEXT_PATTERNS = (
    ("agpl-3", "gnu AFFERO general public licen[cs]e as published by ... version 3"),
    (
        "agpl-3",
        "free COPYLEFT license for software and other kinds of works specifically designed to ensure",
    ),
    ("lgpl-3", "gnu LESSER general public licen[cs]e as published by ... version 3"),
    (
        "lgpl-3",
        "version of the gnu LESSER general public license incorporates the terms and conditions of version 3",
    ),
    (
        "lgpl-2.1",
        "gnu LESSER general public licen[cs]e as published by ... version 2 1",
    ),
    ("lgpl-2.1", "this is the first released version of the LESSER gpl"),
    ("lgpl-2", "GNU library general public licen[cs]e as published by ... version 2"),
    ("gpl-3", "GNU general public licen[cs]e as published by ... version 3"),
    (
        "gpl-3",
        "gnu general public license is a free COPYLEFT license for software and other kinds of works",
    ),
    ("gpl-2", "GNU general public licen[cs]e as published by ... version 2"),
    (
        "gpl-2",
        "GNU general public license is intended to guarantee your freedom to share and change free software",
    ),
    ("gpl-1", "GNU general public licen[cs]e as published by ... version 1"),
    ("gfdl", "with no INVARIANT sections (?:with )?no front cover texts"),
    (
        "classpath-exception",
        "linking this library STATICALLY or dynamically with other modules is making a combined",
    ),
    (
        "font-exception",
        "if you create a document which uses this font and EMBED this font",
    ),
    (
        "bison-exception",
        "you may create a larger work that contains part or all of the BISON parser skeleton",
    ),
    (
        "autoconf-exception",
        "part of a program that contains a configuration script generated by AUTOCONF",
    ),
    (
        "apache-2",
        "licensed to the apache software foundation ASF under one or more contributor license agreements",
    ),
    (
        "apache-2",
        "terms and conditions for use REPRODUCTION and distribution as defined by sections 1 through 9",
    ),
    ("apache-1.1", "products derived from this software may not be called APACHE"),
    ("x11", "the name of the x CONSORTIUM shall not be used in advertising"),
    ("ncsa", "to deal with the software without RESTRICTION"),
    (
        "mit",
        "to deal in the software without RESTRICTION including without limitation the rights to use",
    ),
    (
        "mit",
        "this permission notice shall be included in all copies or SUBSTANTIAL portions of the software",
    ),
    (
        "bsl-1",
        "granted free of charge to any person or organization OBTAINING a copy of the software",
    ),
    (
        "ofl-1.1",
        "granted free of charge to any person OBTAINING a copy of the font software",
    ),
    ("unicode", "to any person obtaining a copy of the UNICODE data files"),
    (
        "mit",
        "permission is HEREBY granted free of charge to any person obtaining a copy",
    ),
    (
        "isc",
        "for any purpose with or without fee is HEREBY granted provided that the above copyright notice",
    ),
    (
        "0bsd",
        "for any purpose with or without fee is HEREBY granted the software is provided as is",
    ),
    (
        "hpnd",
        "its documentation for any purpose and without fee is HEREBY granted provided that",
    ),
    (
        "postgresql",
        "for any purpose without fee and without a written agreement is HEREBY granted",
    ),
    (
        "bsd-4-clause",
        "all advertising materials MENTIONING features or use of this software must display",
    ),
    (
        "bsd-3-clause-clear",
        "no express or implied licenses to any party s PATENT rights are granted by this license",
    ),
    (
        "bsd-3-clause",
        "be used to ENDORSE or promote products derived from this software without specific prior",
    ),
    (
        "bsd-2-clause",
        "other MATERIALS provided with the distribution this software is provided",
    ),
    (
        "bsd",
        "REDISTRIBUTION and use in source and binary forms with or without modification are permitted",
    ),
    ("zlib", "the origin of this software must not be MISREPRESENTED"),
    ("libpng", "the PNG reference library is supplied as is"),
    ("ijg", "this software is based in part on the work of the independent JPEG group"),
    ("openssl", "this product includes software developed by the OPENSSL project"),
    ("php-3", "this product includes PHP software freely available from"),
    ("json", "the software shall be used for good not EVIL"),
    (
        "unlicense",
        "this is free and UNENCUMBERED software released into the public domain",
    ),
    ("beerware", "you think this stuff is worth it you can buy me a BEER in return"),
    ("blessing", "in place of a legal notice here is a BLESSING"),
    (
        "fair",
        "usage of the works is permitted provided that this INSTRUMENT is retained",
    ),
    (
        "fsfap",
        "with or without modification are permitted in any medium without ROYALTY",
    ),
    ("fsful", "the free software foundation gives UNLIMITED permission to copy"),
    (
        "mpl-2",
        "this source code form is subject to the terms of the MOZILLA public license(?: v 2 0)?",
    ),
    (
        "mpl-1.1",
        "the contents of this file are subject to the MOZILLA public license version 1 1",
    ),
    (
        "epl-2",
        "made available under the terms of the ECLIPSE public license (?:v ?)?2 0",
    ),
    (
        "epl-1",
        "made available under the terms of the ECLIPSE public license (?:v ?)?1 0",
    ),
    ("artistic", "maintains some SEMBLANCE of artistic control over the development"),
    ("perl", "under the same terms as PERL (?:5 )?itself"),
    ("ruby", "under the same terms as RUBY(?: itself)?"),
    (
        "lppl",
        "may be distributed and or modified under the conditions of the LATEX project public license",
    ),
    ("psf-2", "this license agreement is between the PYTHON software foundation"),
    ("w3c", "by obtaining (?:using )?and or copying this work you the LICENSEE agree"),
    ("cc0", "has WAIVED all copyright and related or neighbou?ring rights"),
    (
        "cc0",
        "dedicated all copyright and related and NEIGHBORING rights ... to the public domain",
    ),
    (
        "us-government",
        "work of the (?:united states|u s) (?:federal )?GOVERNMENT ... not subject to copyright",
    ),
    (
        "ogl-uk",
        "contains public SECTOR information licensed under the open government licence",
    ),
    (
        "proprietary",
        "UNAUTHORIZED copying of this file via any medium is strictly prohibited",
    ),
    (
        "proprietary",
        "no part of this (?:publication|book|work|document|website) may be REPRODUCED",
    ),
    ("proprietary", "may not be published broadcast REWRITTEN or redistributed"),
    (
        "proprietary",
        "(?:is|contains) (?:the )?confidential and PROPRIETARY information of",
    ),
    (
        "no-ai-training",
        "(?:may|must) not be used (?:for|to) train(?:ing)? ... ARTIFICIAL intelligence",
    ),
    (
        "no-ai-training",
        "rights (?:are )?reserved including those for text and data MINING",
    ),
)

# URLs at which the licences are published.
LICENSE_URL_PATTERNS = (
    ("apache-2", "APACHE org licenses license 2 0"),
    ("mit", "OPENSOURCE org licenses? mit(?: license)?"),
    ("mit", "CHOOSEALICENSE com licenses mit"),
    ("isc", "OPENSOURCE org licenses? isc"),
    ("bsd-3-clause", "OPENSOURCE org licenses? bsd 3 clause"),
    ("bsd-2-clause", "OPENSOURCE org licenses? bsd (?:2 clause|license)"),
    ("agpl-3", "GNU org licenses agpl(?: 3 0)?"),
    ("lgpl-3", "GNU org licenses lgpl 3 0"),
    ("lgpl-2.1", "GNU org licenses (?:old licenses )?lgpl 2 1"),
    ("gpl-3", "GNU org licenses gpl 3 0"),
    ("gpl-2", "GNU org licenses (?:old licenses )?gpl 2 0"),
    ("gfdl", "GNU org (?:licenses|copyleft) fdl"),
    ("mpl-2", "MOZILLA org (?:en us )?mpl 2 0"),
    ("epl-2", "ECLIPSE org legal epl (?:2 0|v20)"),
    ("epl-1", "ECLIPSE org legal epl v10"),
    ("bsl-1", "BOOST org license 1 0"),
    ("ofl-1.1", "scripts sil org OFL"),
    ("odbl", "OPENDATACOMMONS org licenses odbl"),
    ("odc-by", "OPENDATACOMMONS org licenses by"),
    ("pddl", "OPENDATACOMMONS org licenses pddl"),
    ("ogl-uk", "NATIONALARCHIVES gov uk doc open government licence"),
    ("cc0", "CREATIVECOMMONS org publicdomain zero"),
    ("public-domain", "CREATIVECOMMONS org publicdomain mark"),
    ("unlicense", "UNLICENSE org"),
)

# Versioned licences as (label prefix, name pattern, versions that get their own label).
VERSIONED_NAMES = (
    ("agpl", "(?:gnu )?AFFERO (?:general public licen[cs]e|gpl)", "3 1"),
    ("lgpl", "(?:gnu )?LESSER (?:general public licen[cs]e|gpl)", "3 2.1"),
    ("lgpl", "GNU library general public licen[cs]e", "2"),
    ("gpl", "GNU (?:general )?public licen[cs]e(?: gpl)?", "3 2 1"),
    ("gfdl", "GNU free documentation licen[cs]e", "1.3 1.2 1.1"),
    ("apache", "APACHE (?:software )?licen[cs]e", "2 1.1 1"),
    ("mpl", "MOZILLA public licen[cs]e", "2 1.1 1"),
    ("epl", "ECLIPSE public licen[cs]e", "2 1"),
    ("eupl", "EUROPEAN union public licen[cs]e", "1.2 1.1 1"),
    ("cddl", "common development and DISTRIBUTION licen[cs]e", "1.1 1"),
    ("afl", "ACADEMIC free licen[cs]e", "3 2.1 2"),
    ("osl", "open SOFTWARE licen[cs]e", "3 2.1 2"),
    ("ecl", "EDUCATIONAL community licen[cs]e", "2 1"),
    ("ofl", "(?:sil )?open FONT licen[cs]e", "1.1 1"),
    ("apsl", "APPLE public source licen[cs]e", "2 1.2"),
    ("npl", "NETSCAPE public licen[cs]e", "1.1 1"),
    ("zpl", "ZOPE public licen[cs]e", "2.1 2"),
    ("rpl", "RECIPROCAL public licen[cs]e", "1.5 1.1"),
    ("elastic", "ELASTIC licen[cs]e", "2"),
    ("mulan-psl", "MULAN (?:permissive software licen[cs]e|psl)", "2 1"),
    ("oldap", "OPENLDAP public licen[cs]e", "2.8"),
)

# Abbreviations that match only when followed by a version.
VERSIONED_ABBREVIATIONS = (
    ("agpl", "3 1"),
    ("lgpl", "3 2.1 2"),
    ("gpl", "3 2 1"),
    ("gfdl", "1.3 1.2 1.1"),
    ("mpl", "2 1.1"),
    ("eupl", "1.2 1.1"),
    ("cddl", "1.1 1"),
    ("cecill", "2.1 2"),
)

# Creative Commons licence elements that may follow attribution (BY), mapped to patterns for their full names.
CC_ELEMENTS = {
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:s|atives?(?: works)?)",
}
CC_COMBINATIONS = ("nc sa", "nc nd", "nc", "sa", "nd", "")

LICENSE_NAME_PATTERNS = (
    ("mit-0", "MIT (?:no attribution|0 licen[cs]e)"),
    ("mit", "spdx license identifier MIT"),
    ("mit", "(?:licensed|released|distributed|available) under (?:the )?MIT"),
    ("mit", "MIT (?:style )?licen[cs]ed?"),
    ("mit", "EXPAT licen[cs]e"),
    ("mit", "MIT lizenz"),
    ("mit", "(?:licence|licencia|licenza|license) MIT"),
    ("x11", "X11 licen[cs]e"),
    ("isc", "ISC licen[cs]ed?"),
    ("isc", "spdx license identifier ISC"),
    ("0bsd", "zero clause BSD(?: licen[cs]e)?"),
    ("0bsd", "BSD zero clause"),
    ("bsd-4-clause", "BSD (?:4|four) clause"),
    ("bsd-4-clause", "(?:(?:4|four) clause|original) BSD licen[cs]e"),
    ("bsd-3-clause-clear", "clear BSD licen[cs]e"),
    ("bsd-3-clause", "BSD (?:3|three) clause"),
    ("bsd-3-clause", "(?:(?:3|three) clause|new|revised|modified) BSD licen[cs]e"),
    ("bsd-2-clause", "BSD (?:2|two) clause"),
    ("bsd-2-clause", "(?:(?:2|two) clause|simplified) BSD licen[cs]e"),
    ("bsd-2-clause", "FREEBSD licen[cs]e"),
    (
        "apache-2",
        "(?:identifier|licen[cs]e|licencia|under|under the) APACHE (?:v ?)?2(?: 0)?",
    ),
    ("apache-2", "APACHE (?:v ?)?2(?: 0)? (?:licen[cs]ed?|lizenz)"),
    ("epl-2", "(?:identifier|licen[cs]e|under|under the) EPL 2 0"),
    ("epl-1", "(?:identifier|licen[cs]e|under|under the) EPL 1 0"),
    ("edl-1", "ECLIPSE distribution licen[cs]e"),
    ("llvm-exception", "with LLVM exceptions?"),
    ("gcc-exception", "GCC runtime library exception"),
    ("classpath-exception", "CLASSPATH exception"),
    ("gpl", "licence publique g[^ ]+rale GNU"),
    ("gpl", "licencia p[^ ]blica general (?:de )?GNU"),
    ("gfdl", "GNU lizenz f[^ ]+r freie dokumentation"),
    ("gfdl", "licence de documentation libre GNU"),
    ("bsl-1", "BOOST software licen[cs]e"),
    ("busl-1.1", "BUSINESS source licen[cs]e"),
    ("sspl", "SERVER side public licen[cs]e"),
    ("fsl", "FUNCTIONAL source licen[cs]e"),
    ("commons-clause", "COMMONS clause (?:license condition|restriction)"),
    ("polyform-noncommercial", "POLYFORM non ?commercial"),
    ("polyform-small-business", "POLYFORM small business"),
    ("polyform-shield", "POLYFORM shield"),
    ("prosperity", "PROSPERITY public licen[cs]e"),
    ("parity", "PARITY public licen[cs]e"),
    ("hippocratic", "HIPPOCRATIC licen[cs]e"),
    ("blueoak-1", "blue OAK model licen[cs]e"),
    ("upl-1", "universal PERMISSIVE licen[cs]e"),
    ("artistic-2", "ARTISTIC (?:licen[cs]e )?(?:version |v ?)?2 0"),
    ("artistic", "(?:perl|clarified|under the) ARTISTIC licen[cs]e"),
    ("psf-2", "PYTHON software foundation licen[cs]e"),
    ("php-3", "PHP licen[cs]e (?:version |v ?)?3"),
    ("ruby", "RUBY licen[cs]e"),
    ("vim", "VIM licen[cs]e"),
    ("postgresql", "POSTGRESQL licen[cs]e"),
    ("openssl", "OPENSSL licen[cs]e"),
    ("zlib", "ZLIB (?:libpng )?licen[cs]e"),
    ("ftl", "FREETYPE (?:project )?licen[cs]e"),
    ("imagemagick", "IMAGEMAGICK licen[cs]e"),
    ("sleepycat", "SLEEPYCAT (?:public )?licen[cs]e"),
    ("wxwindows", "WXWINDOWS library licen[cs]e"),
    ("ncsa", "NCSA open source licen[cs]e"),
    ("nasa-1.3", "NASA open source agreement"),
    ("ms-pl", "MICROSOFT public licen[cs]e"),
    ("ms-rl", "microsoft RECIPROCAL licen[cs]e"),
    ("ipl-1", "IBM public licen[cs]e"),
    ("lpl", "LUCENT public licen[cs]e"),
    ("erlpl", "ERLANG public licen[cs]e"),
    ("cpal-1", "common public ATTRIBUTION licen[cs]e"),
    ("cpl-1", "common public LICENSE"),
    ("qpl-1", "q public LICENSE"),
    ("cpol", "code project open LICENSE"),
    ("lppl", "LATEX project public licen[cs]e"),
    ("efl", "EIFFEL forum licen[cs]e"),
    ("cecill-b", "CECILL b"),
    ("cecill-c", "CECILL c"),
    ("unicode", "UNICODE (?:inc )?licen[cs]e"),
    ("w3c", "W3C (?:software |document |and |notice )+licen[cs]e"),
    ("ubuntu-font", "UBUNTU font licen[cs]e"),
    ("ipa-font", "IPA font licen[cs]e"),
    ("cern-ohl", "CERN (?:open hardware licen[cs]e|ohl)"),
    ("tapr-ohl", "TAPR open hardware licen[cs]e"),
    ("solderpad", "SOLDERPAD hardware licen[cs]e"),
    ("odbl", "open DATABASE licen[cs]e"),
    ("odc-by", "open data COMMONS attribution licen[cs]e"),
    ("pddl", "public domain DEDICATION and licen[cs]e"),
    ("cdla-permissive", "(?:community data license agreement|cdla) PERMISSIVE"),
    ("cdla-sharing", "CDLA sharing"),
    ("ogl-canada", "open government LICENCE canada"),
    ("ogl-uk", "open government LICENCE"),
    ("opl-uk", "open parliament LICENCE"),
    ("etalab", "licence OUVERTE"),
    ("dl-de-by", "DATENLIZENZ deutschland namensnennung"),
    ("dl-de-zero", "DATENLIZENZ deutschland zero"),
    ("nlod", "NORWEGIAN licen[cs]e for open government data"),
    ("free-art", "free art LICENSE"),
    ("free-art", "LICENCE art libre"),
    ("open-publication", "open PUBLICATION licen[cs]e"),
    ("open-game", "open gam(?:e|ing) LICENSE"),
    ("gutenberg", "project GUTENBERG (?:tm )?licen[cs]e"),
    ("openrail", "(?:creativeml|bigscience|bigcode) OPENRAIL"),
    ("openrail", "RESPONSIBLE ai licen[cs]e"),
    ("cc0", "creative COMMONS (?:zero|cc0)"),
    ("cc0", "CC0 (?:1 0|licen[cs]e|public domain)(?: universal)?"),
    ("cc-by-nc", "NAMENSNENNUNG (?:nicht ?kommerziell|keine kommerzielle nutzung)"),
    ("cc-by-sa", "NAMENSNENNUNG weitergabe unter gleichen bedingungen"),
    ("cc-by-nd", "NAMENSNENNUNG keine bearbeitung(?:en)?"),
    ("cc-by-nc", "(?:creative commons )?attribution pas d.utilisation COMMERCIALE"),
    (
        "cc-by-sa",
        "(?:creative commons )?attribution PARTAGE dans les m[^ ]mes conditions",
    ),
    ("cc-by-nd", "(?:creative commons )?ATTRIBUTION pas de modification"),
    ("cc-by-nc", "(?:atribuci[^ ]n|reconocimiento) NOCOMERCIAL"),
    ("cc-by-sa", "(?:atribuci[^ ]n|reconocimiento) COMPARTIRIGUAL"),
    ("cc-by-nd", "(?:atribuci[^ ]n|reconocimiento) SINDERIVADAS"),
    ("public-domain", "(?:released|placed|dedicated) (?:in|into|to) the public DOMAIN"),
    (
        "public-domain",
        "this (?:work|file|code|software|image|text) is in the public DOMAIN",
    ),
    ("public-domain", "public DOMAIN mark"),
    ("unlicense", "(?:the|identifier) UNLICENSE"),
    ("beerware", "BEER ware licen[cs]e"),
    ("eula", "end user licen[cs]e AGREEMENT"),
)

# Low-confidence patterns that identify no specific licence, or that may only mention one.
MENTION_PATTERNS = (
    ("all-rights-reserved", "all rights (?:are )?RESERVED"),
    ("all-rights-reserved", "alle rechte VORBEHALTEN"),
    ("all-rights-reserved", "tous DROITS r[^ ]serv[^ ]s"),
    ("all-rights-reserved", "todos (?:los derechos|os direitos) RESERVADOS"),
    ("all-rights-reserved", "tutti i diritti (?:sono )?RISERVATI"),
    ("all-rights-reserved", "alle rechten VOORBEHOUDEN"),
    (
        "non-commercial",
        "for (?:personal (?:and )?)?non COMMERCIAL (?:use|purposes) only",
    ),
    ("non-commercial", "not for COMMERCIAL use"),
    ("research-only", "for (?:academic )?RESEARCH (?:use|purposes) only"),
    ("crown-copyright", "CROWN copyright"),
    ("creative-commons", "creative COMMONS (?:licen[cs]ed?|lizenz)"),
    ("creative-commons", "some rights RESERVED"),
    ("bsd", "BSD (?:style )?licen[cs]ed?"),
    ("agpl", "AGPL"),
    ("lgpl", "LGPL"),
    ("gpl", "(?:gnu|under the) GPL"),
    ("gpl", "GPL licen[cs]ed?"),
    ("gfdl", "GFDL"),
    ("eupl", "EUPL"),
    ("odbl", "ODBL"),
    ("cc0", "CC0"),
    ("0bsd", "0BSD"),
    ("wtfpl", "WTFPL"),
    ("public-domain", "GEMEINFREI"),
)


def _version_pattern(version: str) -> str:
    digits = (
        version.replace(".", " ")
        if "." in version
        else f"{version}(?: 0|(?! [1-9](?![^ ])))"
    )
    return f"(?:version |v ?)?{digits}"


def _versioned_patterns() -> Iterator[tuple[str, str]]:
    for prefix, name_pattern, versions in VERSIONED_NAMES:
        yield from (
            (f"{prefix}-{version}", f"{name_pattern} {_version_pattern(version)}")
            for version in versions.split()
        )
    for prefix, versions in VERSIONED_ABBREVIATIONS:
        for version in versions.split():
            yield f"{prefix}-{version}", f"{prefix.upper()} {_version_pattern(version)}"
            yield f"{prefix}-{version}", f"{prefix.upper()}V{version.replace('.', ' ')}"


def _creative_commons_patterns() -> Iterator[tuple[str, str]]:
    for elements in map(str.split, CC_COMBINATIONS):
        short_name = " ".join(["by", *elements])
        full_name = " ".join(["attribution", *map(CC_ELEMENTS.get, elements)])
        label = "-".join(["cc", "by", *elements])
        yield label, f"CREATIVECOMMONS org licenses {short_name}"
        yield label, f"creative COMMONS (?:licen[cs]e )?(?:{full_name}|{short_name})"
        yield label, (
            f"CC {short_name}" if elements else "CC by (?:[1-4] [05]|licen[cs]ed?)"
        )


SIGNATURES = (
    *(Signature(label, pattern, 0.99) for label, pattern in LICENSE_TEXT_PATTERNS),
    *(Signature(label, pattern, 0.95) for label, pattern in LICENSE_URL_PATTERNS),
    *(Signature(label, pattern, 0.9, base=True) for label, pattern in BASE_PHRASES),
    *(
        Signature(label, pattern, 0.9)
        for label, pattern in (*_versioned_patterns(), *_creative_commons_patterns())
    ),
    *(Signature(label, pattern, 0.8) for label, pattern in LICENSE_NAME_PATTERNS),
    *(
        Signature(prefix, name_pattern, 0.7)
        for prefix, name_pattern, _ in VERSIONED_NAMES
    ),
    *(Signature(label, pattern, 0.5) for label, pattern in MENTION_PATTERNS),
)
