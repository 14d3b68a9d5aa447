"""DataFrame operators shared by the jobs: landing-copy dedupe, the
brute-force rule, size-checked broadcasts and skew-safe ordered operators."""
