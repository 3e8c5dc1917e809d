import numpy as np

from quayside.llm.boosting import AdditiveModel, BoostedTrees

RNG = np.random.default_rng(0)
TRAINING, HELD_OUT = RNG.uniform(-1, 1, (2, 3000, 4))


def crossed(features):
    return ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)


def accuracy(predictions, label_fn):
    return np.mean(predictions == label_fn(HELD_OUT))


def test_main_effects_learn_non_monotonic_function():
    def in_band(features):
        return (np.abs(features[:, 2]) < 0.4).astype(float)

    model = AdditiveModel.fit(TRAINING, in_band(TRAINING), pairs=0)
    assert accuracy(model.probabilities(HELD_OUT) > 0.5, in_band) > 0.98


def test_learning_interaction_requires_pairwise_term():
    main_effects_model, pairwise_model = (
        AdditiveModel.fit(TRAINING, crossed(TRAINING), pairs=num_pairs)
        for num_pairs in (0, 1)
    )
    assert pairwise_model.terms[-1].columns == (1, 3)
    assert accuracy(main_effects_model.probabilities(HELD_OUT) > 0.5, crossed) < 0.6
    assert accuracy(pairwise_model.probabilities(HELD_OUT) > 0.5, crossed) > 0.97


def test_boosted_trees_learn_interaction():
    assert (
        accuracy(
            BoostedTrees.fit(TRAINING, crossed(TRAINING)).log_odds(HELD_OUT) > 0,
            crossed,
        )
        > 0.97
    )


def test_constant_features_predict_base_rate():
    model = AdditiveModel.fit(np.zeros((8, 2)), np.array([1, 1, 1, 0] * 2, float))
    assert np.allclose(model.probabilities(np.array([[0.0, 0.0], [5.0, -5.0]])), 0.75)
