"""Sentence patterns for licence notices, and the sequence rules that identify each licence.

Sentence patterns are regular expressions matched against normalised text: lower case, single
spaces, no punctuation except dots within numbers, "licence" spelled "license", and "v2" expanded to
"version 2". Patterns follow the public licence texts, and licences use their SPDX identifiers.
"""

from __future__ import annotations

from typing import NamedTuple

# Prefilter keywords. Every known sentence and all legal wording contain at least one, so filtering
# on them is only an optimisation.
CUE_WORDS = (
    "licen copyright reserved warrant permission redistribut domain commons liable evil advertising"
    " endorse under governed subject provided basis later commercial misrepresent acknowledg"
    " altered dedication conditions gpl gfdl cc0"
).split()
# An unmatched sentence with legal wording is classified as unknown, wherever it appears.
LEGAL_WORDING = (
    r"licen[cs]|copyright|warrant[iy]|redistribut|rights reserved|creative commons"
)
# In a text with a notice, a sentence that forbids, limits or charges for a use is a prohibition.
PROHIBITION = (
    r"(?:may|must|shall) not (?:be )?(?:use|sell|sold|cop[yi]|modif|(?:re)?distribut|reproduc)"
    r"|\b(?:use|copying|reproduction|(?:re)?distribution|resale|modification|training) .{0,60}"
    r"(?:forbidden|prohibited|not permitted|not allowed)"
    r"|\buse (?:\w+ ){0,4}is (?:limited|restricted) to"
    r"|\b(?:may|can|shall) (?:(?:only|solely) (?:be )?use"
    r"|(?:be )?used? (?:\w+ ){0,4}(?:only|solely|exclusively))"
    r"|\b(?:must|shall|agrees? to) pay"
)
# Words that restrict a grant, so they are never treated as part of a name.
RESTRICTING_WORDS = frozenset(
    "commercial commercially noncommercial nonprofit personal proprietary confidential fee only"
    " solely exclusively except unless not never must prohibited forbidden restricted".split()
)

_GRANT = (
    r"(?<!not )(?<!longer )(?:(?:licensed|released|distributed|available|published|provided|"
    r"modify it) under|governed by|subject to|spdx license identifier|^license) "
    r"(?:the terms of )?(?:the |an? )?"
)
# Ambiguous names only count as licence names when followed by one of these suffixes.
_LICENCE_LOOKAHEAD = r"(?=(?: style| software| open source)? license| version| \d|$)"
_APACHE = f"apache{_LICENCE_LOOKAHEAD}(?: software)?(?: license)?"
_PUBLISHER = r"(?: as published by the free software foundation)?(?: either)?"
_GNU_NAMES = {
    "AGPL": r"(?:affero general public license|agpl)",
    "LGPL": r"(?:(?:lesser|library) general public license|lgpl)",
    "GPL": r"(?:general public license|gpl)",
    "GFDL": r"(?:free documentation license|gfdl)",
}
_GNU_VERSIONS = {
    "AGPL": ("3.0",),
    "LGPL": ("2.1", "2.0", "3.0"),
    "GPL": ("1.0", "2.0", "3.0"),
    "GFDL": ("1.1", "1.2", "1.3"),
}
_CC = r"(?:creative commons (?:attribution|(?:cc )?by)|cc by)"
_CC_TERMS = {
    "NC": r"(?:nc|non ?commercial)",
    "SA": r"(?:sa|share ?alike)",
    "ND": r"(?:nd|no ?deriv(?:ative)?s)",
}
_CC_VARIANTS = {
    "CC-BY-NC-ND": "non-commercial",
    "CC-BY-NC-SA": "non-commercial",
    "CC-BY-NC": "non-commercial",
    "CC-BY-ND": "restricted",
    "CC-BY-SA": "copyleft",
    "CC-BY": "permissive",
}


class Rule(NamedTuple):
    """A licence matching rule, where ``sequence`` lists sentence identifiers in order.

    A step may list alternatives as ``a|b``. A ``?`` suffix means optional, and ``*`` zero or more.
    """

    licence: str
    category: str
    sequence: str


def _build_version_patterns(
    name: str, pattern: str, versions: tuple[str, ...]
) -> dict[str, str]:
    """Build a pattern for each version of a licence, followed by an unversioned fallback."""
    versioned_patterns = {
        f"{name}-{version}": rf"{pattern} (?:version )?"
        + version.replace(".", r"\.").replace(r"\.0", r"(?:\.0)?")
        + "(?: only)?"
        for version in versions
    }
    return {**versioned_patterns, name: pattern}


def _build_named_licences() -> dict[str, tuple[str, str]]:
    """Map each licence that a single sentence can grant to its category and name pattern."""
    families = [
        ("permissive", {"MIT": f"mit{_LICENCE_LOOKAHEAD}"}),
        ("permissive", {"ISC": f"isc{_LICENCE_LOOKAHEAD}"}),
        ("permissive", {"BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|new bsd)"}),
        (
            "permissive",
            {"BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)"},
        ),
        ("permissive", {"BSD": f"bsd{_LICENCE_LOOKAHEAD}"}),
        ("permissive", _build_version_patterns("Apache", _APACHE, ("2.0",))),
        ("permissive", {"BSL-1.0": r"(?:boost software license|bsl 1\.0)"}),
        ("public-domain", {"Unlicense": "unlicense"}),
        (
            "public-domain",
            {"CC0-1.0": "(?:(?:creative commons )?cc0|creative commons zero)"},
        ),
        (
            "copyleft",
            _build_version_patterns(
                "MPL", "(?:mozilla public license|mpl)", ("1.1", "2.0")
            ),
        ),
        (
            "copyleft",
            _build_version_patterns(
                "EPL", "(?:eclipse public license|epl)", ("1.0", "2.0")
            ),
        ),
        (
            "copyleft",
            _build_version_patterns(
                "Artistic", f"artistic{_LICENCE_LOOKAHEAD}(?: license)?", ("1.0", "2.0")
            ),
        ),
    ]
    for name, name_pattern in _GNU_NAMES.items():
        pattern = f"(?:gnu )?{name_pattern}{_PUBLISHER}"
        families.append(
            ("copyleft", _build_version_patterns(name, pattern, _GNU_VERSIONS[name]))
        )
    for name, category in _CC_VARIANTS.items():
        pattern = " ".join([_CC, *(_CC_TERMS[term] for term in name.split("-")[2:])])
        families.append(
            (category, _build_version_patterns(name, pattern, ("3.0", "4.0")))
        )
    return {
        name: (category, pattern)
        for category, patterns in families
        for name, pattern in patterns.items()
    }


def _build_title_patterns() -> dict[str, str]:
    """Build patterns for the titles at the start of full copyleft licence texts."""
    families = {
        name: (f"^gnu {_GNU_NAMES[name]}", _GNU_VERSIONS[name]) for name in _GNU_NAMES
    }
    families["MPL"] = ("^mozilla public license", ("1.1", "2.0"))
    artistic = "^the artistic license"
    titles = {"Artistic-2.0": rf"{artistic} 2\.0", "Artistic-1.0": f"{artistic}$"}
    for name, (pattern, versions) in families.items():
        titles |= _build_version_patterns(name, pattern, versions)
        del titles[name]
    return titles


_NAMED = _build_named_licences()
_TITLES = _build_title_patterns()

# If two patterns match at the same position, the one listed first takes precedence.
SENTENCES = {
    **{f"under-{name}": _GRANT + pattern for name, (_, pattern) in _NAMED.items()},
    **{f"title-{name}": pattern for name, pattern in _TITLES.items()},
    "title-Apache-2.0": r"^apache license version 2\.0 january 2004",
    "title-CC0-1.0": r"^(?:creative commons legal code )?cc0 1\.0 universal",
    "heading": (
        r"^(?:(?:the )?(?:(?:mit|isc|zlib|bsd|\d clause) )*licens(?:e|ing)(?: mit)?"
        r"|creative commons legal code)$"
    ),
    "or-later": r"(?:or (?:at your option )?any later version|(?<=\d )or later)",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": (
        "the above copyright notice and this permission notice (?:including the next paragraph )?"
        "shall be included"
    ),
    "not-evil": "the software shall be used for good not evil",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "zlib-thanks": "an acknowledge?ment in the product documentation would be appreciated",
    "zlib-altered": "altered source versions must be plainly marked as such",
    "zlib-notice": "this notice may not be removed or altered from any source distribution",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "unlicense-use": "for any purpose commercial or non commercial and by any means",
    "unlicense-waiver": "dedicate any and all copyright interest in the software to the public",
    "unlicense-intent": "we (?:make|intend) this dedication",
    "public-domain": (
        "(?<!not )(?:is in|(?:released|placed) in(?:to)?|dedicated to) the public domain"
    ),
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-appendix": "^appendix how to apply the apache license to your work",
    "apache-closing": "by reason of your accepting any such warranty or additional liability",
    "end-of-terms": "^end of terms and conditions",
    "cc0-closing": "creative commons is not a party to this document",
    "no-commerce": (
        r"(?:no|not|never) (?:(?!only |limited )\w+ ){0,5}commercial(?:ly| use| purposes?)"
        r"|commercial use .{0,40}(?:forbidden|prohibited|not permitted|not allowed)"
        r"|(?:only|solely) for (?:\w+ ){0,3}non ?commercial (?:use|purposes?)"
        r"|non ?commercial (?:\w+ ){1,3}(?<!distribution and )only"
    ),
    "obtain-copy": "you (?:may obtain|should have received) a copy of the .{0,40}license",
    "see-licence": (
        r"see .{0,44}license(?: \w+){0,2} for (?:more |full )?"
        "(?:details|information|the specific language)"
    ),
    "as-is": "(?:provided .{0,60}as is|on an as is basis|but without any warranty)",
    "no-liability": "in no event (?:shall|will) .{0,80}liable for",
    "all-rights-reserved": "all rights reserved",
    "copyright": r"copyright (?:c )?(?:\d{4}|yyyy)|^copyright c",
}

# Extra words allowed around each sentence pattern. Sentences that grant a licence by name share
# the ``under`` key, and titles share the ``title`` key.
WORDING = {
    "under": (
        "a the style open source software public license licenses version international unported"
        " generic universal as published by the free software foundation either of and that which"
        " can be found in see file txt md for more details"
    ),
    "or-later": "as published by the free software foundation",
    "mit-grant": (
        "of this software work and associated documentation files the to deal in without"
        " restriction including limitation rights use copy modify merge publish distribute"
        " sublicense or sell copies permit persons whom is furnished do so subject following"
        " conditions"
    ),
    "mit-notice": "in all copies or substantial portions of the software",
    "isc-grant": (
        "purpose with or without fee is hereby granted provided that the above copyright notice"
        " and this permission appear in all copies"
    ),
    "bsd-grant": "are permitted provided that the following conditions met",
    "bsd-source": "this list of conditions and the following disclaimer",
    "bsd-binary": (
        "this list of conditions and the following disclaimer in documentation or other materials"
        " provided with distribution"
    ),
    "bsd-advertising": "must",
    "bsd-endorsement": "not without specific prior written permission",
    "zlib-grant": (
        "including commercial applications and to alter it redistribute freely subject the"
        " following restrictions"
    ),
    "zlib-origin": "you must not claim that wrote the original software",
    "zlib-thanks": "but is not required",
    "zlib-altered": "and must not be misrepresented as being the original software",
    "unlicense-waiver": "domain",
    "unlicense-intent": (
        "for the benefit of public at large and to detriment our heirs successors be an overt act"
        " relinquishment in perpetuity all present future rights this software under copyright law"
    ),
    "see-licence": "governing permissions rights and limitations under the license",
    "apache-closing": "only not",
    "obtain-copy": "not",
    "as-is": "unless not",
    "no-liability": "not",
}
# The rights each grant enumerates. A grant that lists only a subset withholds the rest.
RIGHTS = {
    "mit-grant": "use copy modify merge publish distribute sublicense sell",
    "zlib-grant": "commercial alter redistribute",
    "unlicense-use": "copy modify publish use compile sell distribute",
}
# Sentences that may continue with free text, such as a name, an address or a list of disclaimers.
OPEN_ENDED = frozenset(
    "title copyright all-rights-reserved bsd-advertising public-domain cc0-closing no-commerce"
    " obtain-copy as-is no-liability".split()
)
# Sentences that neither grant nor restrict anything, so they do not have to match a rule.
NEUTRAL = frozenset(
    "heading copyright or-later apache-compliance obtain-copy see-licence as-is"
    " no-liability".split()
)

_DISCLAIMER = "as-is? no-liability?"
_BSD = "all-rights-reserved? bsd-grant bsd-source bsd-binary"
# The clauses of a long licence between its title and its closing sentence.
_CLAUSES = "unknown|prose|as-is|no-liability*"
_APACHE_TEXT = f"title-Apache-2.0 {_CLAUSES} apache-closing end-of-terms?"

# Rules are applied in order, and each consumes the sentences it matches. A longer licence must
# therefore precede any licence it contains, and a leading "all rights reserved" is consumed as
# part of the grant that follows it.
RULES = (
    Rule("LicenseRef-Non-Commercial", "non-commercial", "no-commerce"),
    Rule("JSON", "restricted", "mit-grant mit-notice not-evil"),
    Rule(
        "MIT", "permissive", f"all-rights-reserved? mit-grant mit-notice {_DISCLAIMER}"
    ),
    Rule("MIT-0", "permissive", "mit-grant as-is"),
    Rule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD} bsd-advertising bsd-endorsement {_DISCLAIMER}",
    ),
    Rule("BSD-3-Clause", "permissive", f"{_BSD} bsd-endorsement {_DISCLAIMER}"),
    Rule("BSD-2-Clause", "permissive", f"{_BSD} as-is"),
    Rule("ISC", "permissive", "all-rights-reserved? isc-grant as-is"),
    Rule(
        "Zlib",
        "permissive",
        "as-is no-liability zlib-grant zlib-origin? zlib-thanks? zlib-altered? zlib-notice?",
    ),
    Rule(
        "Unlicense",
        "public-domain",
        "unlicense-grant unlicense-use? unlicense-waiver? unlicense-intent*",
    ),
    Rule(
        "Apache-2.0",
        "permissive",
        f"{_APACHE_TEXT} apache-appendix {_CLAUSES} copyright",
    ),
    Rule("Apache-2.0", "permissive", _APACHE_TEXT),
    Rule(
        "CC0-1.0",
        "public-domain",
        f"title-CC0-1.0 under-CC0-1.0|{_CLAUSES} cc0-closing",
    ),
    # The MPL-1.1 text ends with a sample notice that includes "all rights reserved".
    Rule(
        "MPL-1.1",
        "copyleft",
        f"under-MPL-1.1 apache-compliance obtain-copy|see-licence|{_CLAUSES} all-rights-reserved",
    ),
    *(Rule(name, "copyleft", f"title-{name}") for name in _TITLES),
    *(
        Rule(
            f"{name}-{version}-or-later",
            "copyleft",
            f"all-rights-reserved? under-{name}-{version} or-later",
        )
        for name, versions in _GNU_VERSIONS.items()
        for version in versions
    ),
    *(
        Rule(name, category, f"{prefix}under-{name}")
        for name, (category, _) in _NAMED.items()
        for prefix in ("copyright all-rights-reserved ", "")
    ),
    Rule("LicenseRef-Public-Domain", "public-domain", "public-domain"),
    Rule("LicenseRef-All-Rights-Reserved", "restricted", "all-rights-reserved"),
)

# Ordered from most to least restrictive. Unmatched terms override any permissive or public-domain
# grant.
CATEGORIES = (
    "restricted",
    "non-commercial",
    "copyleft",
    "unknown",
    "permissive",
    "public-domain",
)
