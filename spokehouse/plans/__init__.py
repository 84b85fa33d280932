"""The retail model: loaders, whole-warehouse jobs, replays and reports."""
