"""The reports, data checks, landing-folder jobs and publishing jobs, as DataFrame functions."""
