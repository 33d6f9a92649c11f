"""Text templates for detecting common licenses. Names are SPDX identifiers where available."""

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "reserved",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)


class License(NamedTuple):
    """A license and its templates: notices and distinctive passages, each at least three words long."""

    name: str
    category: str
    templates: tuple[str, ...]


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list"
    " of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright"
    " notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission."
)


def _make_spdx_license(name: str, category: str, *templates: str) -> License:
    return License(name, category, (f"SPDX-License-Identifier: {name}", *templates))


def _make_gnu_license(short_name: str, title: str, version: str) -> License:
    return _make_spdx_license(
        f"{short_name}-{float(version)}",
        "copyleft",
        f"GNU {title}, version {version}",
        f"GNU {title} v{version}",
        f"under the {short_name}v{version}",
        f"under the terms of the GNU {title} as published by the Free Software Foundation, either version {version} of"
        " the License",
    )


def _make_cc_license(
    short_name: str, title: str, category: str, version: str
) -> License:
    return _make_spdx_license(
        f"CC-{short_name}-{version}",
        category,
        f"CC {short_name} {version}",
        f"Creative Commons {title} {version}",
    )


LICENSES = (
    License("All-Rights-Reserved", "reserved", ("All rights reserved",)),
    _make_spdx_license(
        "MIT",
        "permissive",
        "the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software",
    ),
    _make_spdx_license(
        "Apache-2.0",
        "permissive",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    _make_spdx_license(
        "BSD-2-Clause", "permissive", "BSD 2-Clause License", _BSD_CONDITIONS
    ),
    _make_spdx_license(
        "BSD-3-Clause",
        "permissive",
        "BSD 3-Clause License",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",
    ),
    _make_spdx_license(
        "ISC",
        "permissive",
        "the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    _make_spdx_license(
        "MPL-2.0",
        "copyleft",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    _make_spdx_license(
        "EPL-2.0",
        "copyleft",
        "Eclipse Public License 2.0",
        "Eclipse Public License - v 2.0",
    ),
    _make_gnu_license("GPL", "General Public License", "2"),
    _make_gnu_license("GPL", "General Public License", "3"),
    _make_gnu_license("LGPL", "Lesser General Public License", "2.1"),
    _make_gnu_license("LGPL", "Lesser General Public License", "3"),
    _make_gnu_license("AGPL", "Affero General Public License", "3"),
    *(
        _make_cc_license(short_name, title, category, version)
        for short_name, title, category in (
            ("BY", "Attribution", "permissive"),
            ("BY-SA", "Attribution-ShareAlike", "copyleft"),
            ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
            ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"),
        )
        for version in ("3.0", "4.0")
    ),
    _make_spdx_license("CC0-1.0", "public_domain", "CC0 1.0"),
    _make_spdx_license(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain",
    ),
)
