"""Binary text classifiers: training on Spark, scoring, saving and loading."""
