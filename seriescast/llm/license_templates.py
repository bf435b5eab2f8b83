"""Templates for common licenses and notices, written in the markup of the SPDX matching guidelines.

Matching ignores case and punctuation. A ``match`` regex is applied to the lowercased, space-joined words of its region.
"""

# Phrases that indicate licensed text wherever they appear in a document.
KEY_PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _var(name: str, pattern: str) -> str:
    return f'<<var;name="{name}";match="{pattern}">>'


_LICENSE = _var("spelling", "licen[sc]e")
_VERSION = _var("version", r"(version |v ?)?\d( \d)?")
_HOLDER = _var("holder", ".+")

_GNU_NOTICE = f"""
    This {_var("work", ".+")} is free software: you can redistribute it and/or modify it under the terms of the GNU
    {{kind}} General Public License as published by the Free Software Foundation, {_optional("either")} {_VERSION}
    {_optional("of the License")} {_optional("or (at your option) any later version")}
"""

_MIT = f"""
    {_optional("MIT License")} {_optional(f"Copyright {_HOLDER}")}
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice {_optional("(including the next paragraph)")} shall be included in all copies or
    substantial portions of the Software.
"""

_ISC = f"""
    Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or without fee
    is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
"""

_BULLET = _var("bullet", r"\w?")
_BSD = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: {_BULLET} Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. {_BULLET} Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution. {{more}} THIS SOFTWARE IS PROVIDED
"""
_NO_ENDORSEMENT = f"""
    {_BULLET} Neither the name of {_HOLDER} nor the names of its contributors may be used to endorse or promote products
    derived from this software without specific prior written permission.
"""

_GNU_KINDS = {"gnu-gpl": "", "gnu-lgpl": "Lesser", "gnu-agpl": "Affero"}
_CC_TERMS = {
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
    "nc-nd": "NonCommercial-NoDerivatives",
    "nc-sa": "NonCommercial-ShareAlike",
}

LICENSE_TEMPLATES = [
    (
        "apache-2.0",
        f"Apache {_optional('Software')} {_LICENSE} {_var('version', '(version |v ?)?2( 0)?')}",
    ),
    ("bsd-2-clause", _BSD.format(more="")),
    ("bsd-3-clause", _BSD.format(more=_NO_ENDORSEMENT)),
    ("cc0", f"CC0 1.0 {_optional('Universal')}"),
    ("isc", _ISC),
    ("mit", _MIT),
    ("mit", f"under {_optional('the terms of')} {_optional('the')} MIT {_LICENSE}"),
    ("mpl-2.0", f"Mozilla Public {_LICENSE} {_var('version', '(version |v ?)?2 0')}"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *((label, _GNU_NOTICE.format(kind=kind)) for label, kind in _GNU_KINDS.items()),
    *(
        (label, f"GNU {kind} General Public {_LICENSE} {_VERSION}")
        for label, kind in _GNU_KINDS.items()
    ),
    *((f"cc-by-{suffix}", f"CC BY-{suffix} {_VERSION}") for suffix in _CC_TERMS),
    *(
        (f"cc-by-{suffix}", f"Creative Commons Attribution-{terms} {_VERSION}")
        for suffix, terms in _CC_TERMS.items()
    ),
]
