"""Build, load, refresh and classification jobs that apply the operators to stored tables."""
