"""Sentence patterns for well-known licence notices, and rules that map their sequences to licences.

Patterns are matched against normalised sentences: lowercased, with American spelling, and with each
run of non-alphanumeric characters collapsed to a single space. For example, "v2.0," becomes "v2 0".
"""

from typing import NamedTuple

# Detects legal wording in sentences that match no known pattern.
LEGAL_WORDING_PATTERN = (
    r"\b(licensed|license (agreement|terms)|under .{0,60}license|redistribution)\b"
)

_GRANT_PREFIX = r"(under|subject to|governed by|license|spdx license identifier) "
_TERMS_PREFIX = rf"{_GRANT_PREFIX}(the terms (and conditions )?of )?((the|an?) )?"
_GPL = r"(gnu general public license|(gnu )?gpl)"
_LGPL = r"(gnu (lesser|library) general public license|(gnu )?lgpl)"
_AGPL = r"(gnu affero general public license|(gnu )?agpl)"
_FSF_SUFFIX = r"( as published by the free software foundation)?( either)?"
_CC = r"(cc by|creative commons attribution|creativecommons org licenses by)"
_NC = r" (nc|non ?commercial)"
_SA = r" (sa|share ?alike)"
_ND = r" (nd|no ?deriv\w*)"


def _version_pattern(version: int) -> str:
    return rf" ?(version |v ?)?{version}"


# Keyed by sentence ID. If two patterns match at the same word, the first listed takes precedence.
SENTENCE_PATTERNS = {
    "denial": r"(not|never|no longer) (be |been )?(licensed|released|distributed) under.*",
    "copyright": r"copyright (c |copyright )?\d{4}",
    "rights_reserved": r"all rights reserved",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice .{0,40}shall be included",
    "isc_grant": r"permission to use copy modify and (or )?distribute this software for any purpose"
    r" with or without fee is hereby granted",
    "isc_notice": r"provided that the above copyright notice and this permission notice appear",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose including",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features",
    "bsd_endorsement": r"used to endorse or promote products .{0,80}written permission",
    "as_is": r"is provided .{0,60}as is (and .{0,40}|without .{0,40})warrant\w+",
    "no_warranty": r"in the hope that it will be useful but without any warranty",
    "unlicense_grant": r"free and unencumbered software released into the public domain",
    "names_unlicense": rf"{_TERMS_PREFIX}unlicense",
    "names_mit": rf"{_TERMS_PREFIX}(mit( style)? license)|(license|identifier) mit|the mit license",
    "names_isc": rf"{_TERMS_PREFIX}isc license|(license|identifier) isc",
    "names_bsd2": rf"{_TERMS_PREFIX}(bsd 2 clause|2 clause bsd|simplified bsd)",
    "names_bsd3": rf"{_TERMS_PREFIX}(bsd 3 clause|3 clause bsd|(new|modified|revised) bsd)",
    "names_bsd": rf"{_TERMS_PREFIX}bsd( style)? license",
    "names_apache2": rf"{_TERMS_PREFIX}apache( software)?( license)?{_version_pattern(2)}"
    rf"|apache license{_version_pattern(2)}",
    "names_boost": rf"{_TERMS_PREFIX}(boost software license|bsl 1 0)",
    "names_mpl2": rf"{_TERMS_PREFIX}(mozilla public license|mpl){_version_pattern(2)}",
    "names_epl1": rf"{_TERMS_PREFIX}(eclipse public license|epl){_version_pattern(1)}",
    "names_epl2": rf"{_TERMS_PREFIX}(eclipse public license|epl){_version_pattern(2)}",
    "names_agpl3": rf"{_TERMS_PREFIX}{_AGPL}{_FSF_SUFFIX}{_version_pattern(3)}",
    "names_lgpl3": rf"{_TERMS_PREFIX}{_LGPL}{_FSF_SUFFIX}{_version_pattern(3)}",
    "names_lgpl21": rf"{_TERMS_PREFIX}{_LGPL}{_FSF_SUFFIX}{_version_pattern(2)} 1",
    "names_gpl3": rf"{_TERMS_PREFIX}{_GPL}{_FSF_SUFFIX}{_version_pattern(3)}",
    "names_gpl2": rf"{_TERMS_PREFIX}{_GPL}{_FSF_SUFFIX}{_version_pattern(2)}",
    "names_agpl": rf"{_TERMS_PREFIX}{_AGPL}",
    "names_lgpl": rf"{_TERMS_PREFIX}{_LGPL}",
    "names_gpl": rf"{_TERMS_PREFIX}{_GPL}",
    "names_gfdl": rf"{_TERMS_PREFIX}(gnu free documentation license|gfdl)",
    "or_later": r"or (at your option )?(any later version|later)",
    "names_cc0": r"cc0 1 0|(under|license|identifier) (the )?cc0|creative commons (zero|cc0)",
    "names_cc_by_nc_sa": _CC + _NC + _SA,
    "names_cc_by_nc_nd": _CC + _NC + _ND,
    "names_cc_by_nc": _CC + _NC,
    "names_cc_by_sa": _CC + _SA,
    "names_cc_by_nd": _CC + _ND,
    "names_cc_by": _CC,
    "public_domain": r"(released|placed|dedicated) (in|into|to) the public domain",
}
# A common phrase, so it is ignored unless the sentence also matches another ID or mentions a licence.
OR_LATER_QUALIFIER = "or_later"

# Ordered from least to most restrictive.
LICENCE_KINDS = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)


class LicenceRule(NamedTuple):
    """A licence and the ordered sentence IDs that identify it. An ID ending in ``?`` is optional."""

    licence: str
    kind: str
    sentences: str


# The first matching rule consumes its sentences, so a longer sequence must precede its prefixes.
LICENCE_RULES = (
    LicenceRule(
        "BSD-4-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_advertising"
    ),
    LicenceRule(
        "BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    LicenceRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    LicenceRule("BSD-3-Clause", "permissive", "names_bsd3"),
    LicenceRule("BSD-2-Clause", "permissive", "names_bsd2"),
    LicenceRule("BSD", "permissive", "names_bsd"),
    LicenceRule("MIT", "permissive", "mit_grant mit_notice as_is?"),
    LicenceRule("MIT-0", "permissive", "mit_grant as_is"),
    LicenceRule("MIT", "permissive", "names_mit"),
    LicenceRule("ISC", "permissive", "isc_grant isc_notice as_is?"),
    LicenceRule("0BSD", "permissive", "isc_grant as_is"),
    LicenceRule("ISC", "permissive", "names_isc"),
    LicenceRule("Zlib", "permissive", "as_is zlib_grant"),
    LicenceRule("Apache-2.0", "permissive", "names_apache2"),
    LicenceRule("BSL-1.0", "permissive", "names_boost"),
    LicenceRule("MPL-2.0", "weak_copyleft", "names_mpl2"),
    LicenceRule("EPL-1.0", "weak_copyleft", "names_epl1"),
    LicenceRule("EPL-2.0", "weak_copyleft", "names_epl2"),
    LicenceRule(
        "LGPL-3.0-or-later", "weak_copyleft", "names_lgpl3 or_later no_warranty?"
    ),
    LicenceRule("LGPL-3.0", "weak_copyleft", "names_lgpl3"),
    LicenceRule(
        "LGPL-2.1-or-later", "weak_copyleft", "names_lgpl21 or_later no_warranty?"
    ),
    LicenceRule("LGPL-2.1", "weak_copyleft", "names_lgpl21"),
    LicenceRule("LGPL", "weak_copyleft", "names_lgpl"),
    LicenceRule("AGPL-3.0-or-later", "copyleft", "names_agpl3 or_later no_warranty?"),
    LicenceRule("AGPL-3.0", "copyleft", "names_agpl3"),
    LicenceRule("AGPL", "copyleft", "names_agpl"),
    LicenceRule("GPL-3.0-or-later", "copyleft", "names_gpl3 or_later no_warranty?"),
    LicenceRule("GPL-3.0", "copyleft", "names_gpl3"),
    LicenceRule("GPL-2.0-or-later", "copyleft", "names_gpl2 or_later no_warranty?"),
    LicenceRule("GPL-2.0", "copyleft", "names_gpl2"),
    LicenceRule("GPL", "copyleft", "names_gpl"),
    LicenceRule("GFDL", "copyleft", "names_gfdl"),
    LicenceRule("CC-BY-NC-SA", "restricted", "names_cc_by_nc_sa"),
    LicenceRule("CC-BY-NC-ND", "restricted", "names_cc_by_nc_nd"),
    LicenceRule("CC-BY-NC", "restricted", "names_cc_by_nc"),
    LicenceRule("CC-BY-ND", "restricted", "names_cc_by_nd"),
    LicenceRule("CC-BY-SA", "copyleft", "names_cc_by_sa"),
    LicenceRule("CC-BY", "permissive", "names_cc_by"),
    LicenceRule("CC0-1.0", "public_domain", "public_domain? names_cc0"),
    LicenceRule("Unlicense", "public_domain", "unlicense_grant"),
    LicenceRule("Unlicense", "public_domain", "names_unlicense"),
    LicenceRule("Public-Domain", "public_domain", "public_domain"),
)
# "All rights reserved" just before a licence notice is its preamble. On its own, it means proprietary.
PREAMBLE_SENTENCE_IDS = ("copyright", "rights_reserved")
ALL_RIGHTS_RESERVED_RULE = LicenceRule(
    "All-Rights-Reserved", "proprietary", "rights_reserved"
)
