"""Streaming jobs. Each monitors input folders, maintains its result under `output` and returns it.

Watermarks are not used because corrections arrive months late and must still be applied. Results
are unaffected by batch boundaries, arrival order or duplicates. A job restarted with the same
`output` resumes from its checkpoint.
"""
