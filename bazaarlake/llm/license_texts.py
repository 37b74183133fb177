"""Notices and full texts of common licenses, by name."""

from __future__ import annotations

from importlib.resources import files

# Names as in "Released under the ... License", and identifiers as in SPDX tags.
TITLES = {
    "0bsd": "Zero-Clause BSD", "apache-2.0": "Apache 2.0", "artistic-2.0": "Artistic 2.0", "bsd-2-clause": "BSD 2-Clause", "bsd-3-clause": "BSD 3-Clause",
    "bsl-1.0": "Boost Software", "isc": "ISC", "mit": "MIT", "ms-pl": "Microsoft Public", "ofl-1.1": "SIL Open Font", "zlib": "zlib",
}
PUBLIC = {"epl": ("Eclipse Public License", ["1.0", "2.0"]), "eupl": ("European Union Public Licence", ["1.1", "1.2"]), "mpl": ("Mozilla Public License", ["1.1", "2.0"])}
GNU = {"gpl": ("General", ["1.0", "2.0", "3.0"]), "lgpl": ("Lesser General", ["2.1", "3.0"]), "agpl": ("Affero General", ["3.0"])}
COMMONS = {
    "by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial", "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
PROGRAM = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation"


def templates() -> dict[str, str]:
    """All notices and texts. Names end in -notice, -header, -permission, -tag or -text where a license has several."""
    found = {
        "apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "cc0-1.0": "Licensed under CC0 1.0.",
        "isc-permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
        "mpl-1.1-header": "The contents of this file are subject to the Mozilla Public License Version 1.1",
        "mpl-2.0-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "unlicense": "This is free and unencumbered software released into the public domain.",
    }
    tags = [*TITLES, "cc0-1.0", "unlicense", "lgpl-2.0"]
    for name, title in TITLES.items():
        found |= {name if name not in found else f"{name}-release": f"Released under the {title} License.", f"{name}-notice": f"Licensed under the {title} License."}
    for name, (title, versions) in PUBLIC.items():
        for version in versions:
            tags.append(f"{name}-{version}")
            found[tags[-1]] = f"Licensed under the {title}, version {version}."
    for name, (title, versions) in GNU.items():
        found[f"{name}-header"] = PROGRAM.format(title)
        for version in versions:
            tags.append(f"{name}-{version}")
            number = version.removesuffix(".0")
            found[tags[-1]] = f"This work is licensed under the GNU {title} Public License, version {number}."
            found[f"{tags[-1]}-notice"] = f"Licensed under the GNU {title} Public License, version {number}."
            found[f"{tags[-1]}-header"] = f"{PROGRAM.format(title)}, either version {number} of the License"
    for name, title in COMMONS.items():
        for version in ["1.0", "2.0", "2.5", "3.0", "4.0"]:
            tags.append(f"cc-{name}-{version}")
            found |= {tags[-1]: f"Licensed under CC {name} {version}.", f"{tags[-1]}-notice": f"Licensed under a Creative Commons {title} {version}"}
    found |= {f"{tag}-tag": f"SPDX-License-Identifier: {tag}" for tag in tags}
    return found | {f"{x.name.removesuffix('.txt')}-text": x.read_text("utf-8") for x in (files(__package__) / "licenses").iterdir() if x.name.endswith(".txt")}
