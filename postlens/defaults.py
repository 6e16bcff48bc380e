"""Default settings shared by all jobs."""

# Minimum number of captions a user needs for their posts to be analysed.
MIN_CAPTIONS = 25

# Maximum number of terms used as feature dimensions.
VOCABULARY_SIZE = 262_144

# K-means: default k, search range for k, and stopping criteria.
CLUSTERS = 8
FIRST_K = 2
LAST_K = 20
MAX_ITERATIONS = 20
TOLERANCE = 1e-4

# A randomly initialized fit also stops when an iteration's relative error reduction is below this.
MIN_GAIN = 5e-4

# PySpark's default seed varies between processes, so every fit uses this fixed seed.
SEED = 42
