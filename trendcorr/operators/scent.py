"""Reviews that complain of missing scent, as opposed to those that only hold a keyword.

'Smells fine' and 'crescent' match the keywords of a tracker without saying that anything is missing.  A complaint
needs a word for scent and a word of loss close to it in the same clause: 'no scent', 'the smell is gone'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendcorr.functions.stats import pearson
from trendcorr.functions.text import fold_case
from trendcorr.operators.series import tracker_volume, weekly_series

SCENT = r"(?:scent(?:s|ed)?|smell(?:s|ed|ing)?|fragran(?:ces?|t)|aromas?|odou?rs?|perfumes?)"
# Words that say that something is weak or gone.
LOSS = (r"(?:barely|hardly|scarcely|faint(?:ly|er)?|weak(?:ly|er)?|little|minimal|los(?:t|es?|ing)|lack(?:s|ed|ing)?|"
        r"missing|gone|absent|fad(?:es?|ed|ing)|disappear(?:s|ed)?|vanish(?:es|ed)?|undetectable|non-?existent)")
NEGATION = r"(?:no|not|none|nothing|never|without|zero|cannot|cant|[a-z]+n't)"
# After a negation these words say that the scent is there: 'not too strong', 'no complaints', "can't stop smelling".
PRESENT = (r"(?:too|so|very|overly|overpowering|overwhelming|strong|bad|awful|unpleasant|terrible|complaints?|problems?|"
           r"issues?|doubt|other|only|just|stop|wait|fails?|like|love|mind|sure)")
# Words that begin a new clause.
BREAK = r"(?:and|but|or|so|yet|because|though|although|while|however|since)"
# Scentless on purpose: 'the unscented candles'.
UNSCENTED = r"(?:unscented|scentless|odou?rless)\b(?! (?:candle|one|version|kind|type)s?\b)"


def _complaint_pattern() -> str:
    def gap(words: int) -> str:
        return rf"(?: (?!{BREAK}\b)[\w'-]+){{0,{words}}} "

    not_denied = r"(?<!\bnot )(?<!n't )(?<!\bnever )(?<!\bno )"
    lost = (rf"(?:{not_denied}\b{LOSS}\b|"
            rf"\b{NEGATION}\b(?! (?:[\w'-]+ )?(?:{PRESENT}|{LOSS})\b))")
    return rf"{lost}{gap(3)}{SCENT}\b|\b{SCENT}{gap(4)}{lost}|\b{UNSCENTED}"


def scent_loss_phrase(text: Column) -> Column:
    """The words in which ``text`` complains of missing scent, case-folded; NULL if it doesn't.

    Only English is understood.  Punctuation and words such as 'but' end a clause.
    """
    plain = F.regexp_replace(F.translate(fold_case(text), "’ʼ`\t ", "'''  "), " {2,}", " ")
    return F.nullif(F.regexp_extract(plain, _complaint_pattern(), 0), F.lit(""))


def tracker_scent_loss_correlation(trackers: DataFrame, aligned: DataFrame, complaints: DataFrame) -> DataFrame:
    """Per tracker: r of new cases with keyword matches and with real complaints of missing scent, side by side.

    ``aligned`` has the matches and new cases per tracker and day, ``complaints`` one row (product_id, date) per
    complaining review.
    """
    daily = (tracker_volume(trackers, complaints.withColumn("has_text", F.lit(True)))
             .withColumnRenamed("reviews", "complaints"))
    days = (aligned.join(daily, ["tracker_id", "date"], "left")
            .withColumn("complaints", F.coalesce("complaints", F.lit(0))))
    m, c = "num_no_scent_reviews", "number_of_covid_cases_weekly"
    return (weekly_series(days, ("complaints",)).groupBy("tracker_id")
            .agg(F.count("*").alias("weeks"), F.sum(m).alias("matches"), F.sum("complaints").alias("complaints"),
                 pearson(m, c).alias("r_matches"), pearson("complaints", c).alias("r_complaints")))
