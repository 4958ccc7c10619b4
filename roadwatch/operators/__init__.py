"""Traffic analyses implemented as DataFrame transformations.

Unless a docstring says otherwise, reports with a null in any of their eight fields are ignored, and
reports are not deduplicated.
"""
