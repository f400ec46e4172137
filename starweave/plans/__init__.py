"""Reports, the versioned warehouse store and the jobs that build, refresh,
validate and report on it."""
