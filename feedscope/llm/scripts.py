"""Unicode script detection and script-aware word boundaries."""

from __future__ import annotations

import numpy as np

# The main Unicode ranges of each script. All other letters map to a single fallback script.
SCRIPTS = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
SCRIPT_COUNT = len(SCRIPTS) + 1

# Scripts written without spaces between words.
UNSPACED_SCRIPTS = ("Thai", "Lao", "Tibetan", "Myanmar", "Khmer", "Kana", "Han")

_SCRIPT_IDS = {name: script_id for script_id, name in enumerate(SCRIPTS)}
_SCRIPT_RANGES = np.array(
    sorted((*span, _SCRIPT_IDS[name]) for name in SCRIPTS for span in SCRIPTS[name])
)
_FIRST_UNSPACED = min(start for name in UNSPACED_SCRIPTS for start, _ in SCRIPTS[name])


def get_script_ids(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's script index in SCRIPTS, or `len(SCRIPTS)` if it is unlisted."""
    starts, ends, script_ids = _SCRIPT_RANGES[
        np.searchsorted(_SCRIPT_RANGES[:, 0], code_points, side="right") - 1
    ].T
    return np.where(
        (starts <= code_points) & (code_points <= ends), script_ids, len(SCRIPTS)
    )


def get_word_break_classes(code_points: np.ndarray) -> np.ndarray:
    """Return class ids that change at every word boundary. Code point 0 maps to class 0.

    Unspaced scripts never share a word with other scripts, and each Han character is its own word.
    """
    classes = (code_points > 0).astype(np.uint8)
    positions = np.flatnonzero(code_points >= _FIRST_UNSPACED)
    script_ids = get_script_ids(code_points[positions])
    is_unspaced = np.isin(script_ids, [_SCRIPT_IDS[name] for name in UNSPACED_SCRIPTS])
    han_parity = (script_ids == _SCRIPT_IDS["Han"]) & (positions % 2 == 1)
    classes[positions] = np.where(is_unspaced, 2 * (script_ids + 1) + han_parity, 1)
    return classes
