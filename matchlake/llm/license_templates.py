"""Common license phrases and notice templates, each paired with its license label."""

# License names, matched as exact sequences of consecutive words.
PHRASES = (
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
)

_GNU_LICENSE_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_GNU_NOTICES = (
    "licensed under the {}",
    "you can redistribute it and/or modify it under the terms of the {} "
    "as published by the Free Software Foundation",
)
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Standard notices, fuzzy-matched to tolerate line wrapping, reordering and minor rewording.
TEMPLATES = (
    ("Released under the MIT License", "mit"),
    ("Licensed under the MIT License", "mit"),
    (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "mit",
    ),
    ("Licensed under the Apache License, Version 2.0", "apache"),
    (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "bsd",
    ),
    (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "isc",
    ),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "mpl",
    ),
    (
        "This is free and unencumbered software released into the public domain",
        "unlicense",
    ),
    ("CC0 1.0 Universal", "cc0"),
    ("All rights reserved", "all-rights-reserved"),
    *(
        (text.format(name), label)
        for label, name in _GNU_LICENSE_NAMES.items()
        for text in _GNU_NOTICES
    ),
    *((f"Licensed under {label} 4.0", label) for label in _CREATIVE_COMMONS),
    *(
        (f"Creative Commons {name} 4.0", label)
        for label, name in _CREATIVE_COMMONS.items()
    ),
)
