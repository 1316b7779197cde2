"""Phrases and text templates used for license detection."""

# License names, matched as consecutive words anywhere in the text.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Individual sentences from the public license texts and their standard notices, keyed by label.
LICENSE_TEMPLATES = {
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under"
        " the License is distributed on an AS IS BASIS",
    ],
    "gpl": [
        "Licensed under the GNU General Public License",
        "under the terms of the GNU General Public License",
    ],
    "lgpl": ["GNU Lesser General Public License"],
    "agpl": ["GNU Affero General Public License"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "cc0": ["CC0 1.0 Universal"],
    "cc-by": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "all-rights-reserved": ["All rights reserved"],
}
