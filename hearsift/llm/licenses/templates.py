"""Built-in templates for the text and standard notices of common public licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license `label`, the `form` it appears in (e.g. notice), and its text as SPDX `markup`."""

    label: str
    form: str
    markup: str


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(*phrases: str) -> str:
    return f'<<var;name="wording";match="{"|".join(phrases)}">>'


_NAME = '<<var;name="name";match=".+">>'
_BULLET = _one_of("", "1", "2", "3", "a", "b", "c", "•")
_LICENSE = _one_of("license", "licence")
_GRANTED = _one_of(
    "licensed", "licenced", "released", "distributed", "published", "available"
)
_UNDER = f"{_GRANTED} under {_optional('the terms of')} {_optional(_one_of('the', 'a', 'an'))}"
_TAG = "SPDX-License-Identifier:"

# Literal phrases that mention a license by name.
MENTIONS = (
    Template("mit", "mention", "under the MIT license"),
    Template("apache-2", "mention", "Apache License, Version 2"),
    Template("cc-by-nc", "mention", "CC BY-NC"),
)

_SOFTWARE = _one_of("Software", "Materials")
_MIT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and {_optional("or")} associated documentation files (the "{_SOFTWARE}"), to deal in the
    {_SOFTWARE} without restriction, including without limitation the rights to use, copy, modify,
    merge, publish, distribute, sublicense, and/or sell copies of the {_SOFTWARE}, and to permit
    persons to whom the {_SOFTWARE} {_one_of("is", "are")} furnished to do so, subject to the
    following conditions: The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial
    portions of the {_SOFTWARE}.
"""
_ISC = f"""
    Permission to use, copy, modify, and {_optional("or")} distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies.
"""
_BSD = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {_BULLET} Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_NO_ENDORSEMENT = f"""
    {_BULLET} Neither the {_one_of("name", "names")} of {_NAME} nor the names of
    {_one_of("its", "their", "the")} contributors may be used to endorse or promote products derived
    from this software without specific prior written permission.
"""
_APACHE = f"""
    {_optional("Licensed")} under the Apache License, Version 2.0 (the "License"); you may not use
    this {_NAME} except in compliance with the License.
    {_optional("You may obtain a copy of the License at")}
"""
_MOZILLA = f"""
    This Source Code Form is subject to the terms of the Mozilla Public License,
    {_one_of("v", "version")} 2.0.
"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _gnu_templates(
    label: str, qualifier: str, major: str, minor: str = "0"
) -> tuple[Template, ...]:
    version = f"{major} {_optional('0') if minor == '0' else minor}"
    short_name = label.partition("-")[0]
    notice = f"""
        {_optional(_UNDER)} GNU {qualifier} General Public {_LICENSE} {_optional(short_name)}
        {_optional("as published by the Free Software Foundation")} {_optional("either")}
        {_one_of("version", "v")} {version}
        {_optional("of the License")} {_optional("or (at your option) any later version")}
    """
    return Template(label, "notice", notice), Template(
        label, "tag", f"{_TAG} {short_name} {version}"
    )


def _creative_commons_templates(label: str, conditions: str) -> tuple[Template, ...]:
    version = f"{_one_of('1', '2', '3', '4')} {_one_of('0', '5')}"
    return (
        Template(
            label, "notice", f"Creative Commons Attribution {conditions} {version}"
        ),
        Template(label, "code", f"{_optional(_UNDER)} {label} {version}"),
    )


_NON_COMMERCIAL = _one_of("NonCommercial", "Non-Commercial")
_SHARE_ALIKE = _one_of("ShareAlike", "Share-Alike")
_NO_DERIVATIVES = _one_of("NoDerivatives", "NoDerivs", "No Derivatives")

TEMPLATES = (
    *MENTIONS,
    Template("mit", "text", _MIT),
    Template("mit", "notice", f"{_UNDER} MIT {_LICENSE}"),
    Template("mit", "tag", f"{_TAG} MIT"),
    Template("isc", "text", _ISC),
    Template("bsd-2", "text", f"{_BSD} THIS SOFTWARE IS PROVIDED"),
    Template("bsd-2", "tag", f"{_TAG} BSD-2-Clause"),
    Template("bsd-3", "text", _BSD + _NO_ENDORSEMENT),
    Template("bsd-3", "tag", f"{_TAG} BSD-3-Clause"),
    Template("apache-2", "notice", _APACHE),
    Template("apache-2", "tag", f"{_TAG} Apache-2.0"),
    Template("mpl-2", "notice", _MOZILLA),
    Template("mpl-2", "tag", f"{_TAG} MPL-2.0"),
    *_gnu_templates("gpl-2", "", "2"),
    *_gnu_templates("gpl-3", "", "3"),
    *_gnu_templates("lgpl-2.1", "Lesser", "2", "1"),
    *_gnu_templates("lgpl-3", "Lesser", "3"),
    *_gnu_templates("agpl-3", "Affero", "3"),
    *_creative_commons_templates("cc-by", ""),
    *_creative_commons_templates("cc-by-sa", _SHARE_ALIKE),
    *_creative_commons_templates("cc-by-nd", _NO_DERIVATIVES),
    *_creative_commons_templates("cc-by-nc", _NON_COMMERCIAL),
    *_creative_commons_templates("cc-by-nc-sa", _NON_COMMERCIAL + _SHARE_ALIKE),
    *_creative_commons_templates("cc-by-nc-nd", _NON_COMMERCIAL + _NO_DERIVATIVES),
    Template("cc0", "code", f"CC0 1.0 {_optional('Universal')}"),
    Template("unlicense", "text", _UNLICENSE),
    Template("all-rights-reserved", "notice", "All rights reserved."),
)
