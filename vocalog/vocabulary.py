"""Built-in labels and bin edges. Models trained on tagged corpora rely on them, so they must not change."""

# Default labels for each measure, lowest bin first, keyed as in a labels file.
LABELS_V1 = {
    "speaker_rate_bins": (
        "very slowly",
        "quite slowly",
        "slightly slowly",
        "moderate speed",
        "slightly fast",
        "quite fast",
        "very fast",
    ),
    "snr_bins": (
        "very noisy",
        "quite noisy",
        "slightly noisy",
        "moderate ambient sound",
        "slightly clear",
        "quite clear",
        "very clear",
    ),
    "reverberation_bins": (
        "very roomy sounding",
        "quite roomy sounding",
        "slightly roomy sounding",
        "moderate reverberation",
        "slightly confined sounding",
        "quite confined sounding",
        "very confined sounding",
    ),
    "utterance_level_std": (
        "very monotone",
        "quite monotone",
        "slightly monotone",
        "moderate intonation",
        "slightly expressive",
        "quite expressive",
        "very expressive",
    ),
    "speaker_level_pitch_bins": (
        "very low pitch",
        "quite low pitch",
        "slightly low pitch",
        "moderate pitch",
        "slightly high pitch",
        "quite high pitch",
        "very high pitch",
    ),
    "sdr_bins": (
        "extremely noisy",
        "very noisy",
        "noisy",
        "slightly noisy",
        "almost no noise",
        "very clear",
    ),
    "pesq_bins": (
        "very bad speech quality",
        "bad speech quality",
        "slightly bad speech quality",
        "moderate speech quality",
        "great speech quality",
        "wonderful speech quality",
    ),
}

# Version 2 labels. The distortion (SDR) and quality (PESQ) labels are inherited from version 1.
LABELS_V2 = LABELS_V1 | {
    "speaker_rate_bins": (
        "very slowly",
        "slowly",
        "slightly slowly",
        "moderate speed",
        "slightly fast",
        "fast",
        "very fast",
    ),
    "snr_bins": (
        "very noisy",
        "noisy",
        "slightly noisy",
        "balanced in clarity",
        "slightly clean",
        "clean",
        "very clean",
    ),
    "reverberation_bins": (
        "very distant-sounding",
        "distant-sounding",
        "slightly distant-sounding",
        "slightly close-sounding",
        "very close-sounding",
    ),
    "utterance_level_std": (
        "very monotone",
        "monotone",
        "slightly expressive and animated",
        "expressive and animated",
        "very expressive and animated",
    ),
    "speaker_level_pitch_bins": (
        "very low-pitch",
        "low-pitch",
        "slightly low-pitch",
        "moderate pitch",
        "slightly high-pitch",
        "high-pitch",
        "very high-pitch",
    ),
}

# Published bin edges for each label version, keyed as in an edges file.
# Tagging with these edges keeps a fine-tuning corpus's labels consistent with the model's training corpora.
EDGES_V1 = {
    "speaking_rate": (
        3.508771929824561,
        6.187242299296628,
        8.865712668768696,
        11.544183038240764,
        14.22265340771283,
        16.901123777184896,
        19.579594146656966,
        22.258064516129032,
    ),
    "noise": (
        27.179607391357422,
        33.90050179617746,
        40.62139620099749,
        47.342290605817524,
        54.063185010637554,
        60.78407941545759,
        67.50497382027763,
        74.22586822509766,
    ),
    "reverberation": (
        30.498437881469727,
        34.706024169921875,
        38.91361045837402,
        43.12119674682617,
        47.32878303527832,
        51.53636932373047,
        55.74395561218262,
        59.951541900634766,
    ),
    "speech_monotony": (
        0.0,
        17.430070059640066,
        34.86014011928013,
        52.2902101789202,
        69.72028023856026,
        87.15035029820032,
        104.5804203578404,
        122.01049041748047,
    ),
    "pitch_bins_male": (
        74.04898071289062,
        88.6379623413086,
        103.22694396972656,
        117.81592559814453,
        132.4049072265625,
        146.993896484375,
        161.58287048339844,
        176.17185974121094,
    ),
    "pitch_bins_female": (
        130.46119689941406,
        149.0537567138672,
        167.64630126953125,
        186.23886108398438,
        204.83140563964844,
        223.42396545410156,
        242.01651000976562,
        260.60906982421875,
    ),
}
EDGES_V2 = {
    "speaking_rate": (
        0.0,
        3.8258038258038254,
        7.651607651607651,
        11.477411477411476,
        15.303215303215302,
        19.129019129019127,
        22.95482295482295,
        26.78062678062678,
    ),
    "noise": (
        17.12751579284668,
        25.4012325831822,
        33.67494937351772,
        41.94866616385323,
        50.22238295418875,
        58.49609974452427,
        66.76981653485979,
        75.04353332519531,
    ),
    "reverberation": (10, 35, 45, 55, 59, 60),
    "speech_monotony": (
        0.0,
        20.37920924595424,
        40.75841849190848,
        70,
        90,
        142.6544647216797,
    ),
    "pitch_bins_male": (
        64.6531982421875,
        81.66683959960938,
        98.68048095703125,
        115.69412231445312,
        132.707763671875,
        149.72140502929688,
        166.73504638671875,
        183.74868774414062,
    ),
    "pitch_bins_female": (
        120.17855072021484,
        141.6242690945264,
        163.06998746883795,
        184.51570584314953,
        205.96142421746106,
        227.40714259177264,
        248.8528609660842,
        270.29857934039575,
    ),
    "si-sdr": (
        -17.804332733154297,
        -0.40644073486328125,
        10,
        20,
        25,
        28,
        34.38934326171875,
    ),
    "pesq": (1, 1.7, 2.4, 3.1, 3.6, 4, 4.499948978424072),
}
LABEL_PRESETS = {"v1": LABELS_V1, "v2": LABELS_V2}
EDGE_PRESETS = {"v1": EDGES_V1, "v2": EDGES_V2}

# The seven equal-frequency speaking rate classes, slowest first.
RATE_CLASSES = LABELS_V2["speaker_rate_bins"]

# Sentinel for an unknown accent. The misspelling matches the source corpora.
UNKNOWN_ACCENT = "Unindentified"

# Overall quality labels added to a description when the noise and reverberation labels agree.
POOR_QUALITY_LABEL = "very poor recording"
GOOD_QUALITY_LABEL = "very good recording"
