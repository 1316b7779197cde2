"""Domain-independent DataFrame operators.

All operators are skew-resistant: none shuffles every row of a hot key to a single task.
"""
