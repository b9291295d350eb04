"""Featured item selection and text generation for the stores' social media posts."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillfold.functions.wordings import LANGUAGES
from tillfold.jobs.inputs import Inputs
from tillfold.jobs.posts import write_posts_once
from tillfold.models.chat import ChatModel
from tillfold.operators import posts
from tillfold.operators.generation import TextGenerator, generate_posts
from tillfold.operators.staging import stage
from tillfold.operators.stores import BY_STORE, get_all_stores, with_language
from tillfold.plans import _data
from tillfold.session import resolve_output_dir

log = logging.getLogger(__name__)


def post_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the featured item for each of a store's three posts, with its units and revenue."""
    return _load_featured_items(spark, data_dir).drop("lang")


def post_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each store's three post drafts, with tag, description, template text and prompt."""
    return _build_post_drafts(_load_featured_items(spark, data_dir), data_dir)


def post_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LLM prompt for each post that has a featured item."""
    prompts = post_drafts(spark, data_dir).filter("item_name IS NOT NULL")
    return prompts.select("store_id", "content_type", "lang", "item_name", "prompt")


def generated_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    generator: TextGenerator | None = None,
) -> DataFrame:
    """Generate a post for each prompt, falling back to the template. Saved posts are not regenerated."""
    prompts = post_drafts(spark, data_dir).filter("item_name IS NOT NULL")
    saved_posts = write_posts_once(
        prompts, generator, resolve_output_dir(spark, output_dir)
    )
    return saved_posts.select("store_id", "content_type", "lang", "origin", "text")


def model_written_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate each store's three posts with the LLM configured in the session settings.

    ``origin`` is "template" when the model returned no usable post, and for all posts if no model
    is configured; see ``ChatModel.from_settings``. Later runs retry only those posts.
    """
    model = ChatModel.from_settings(spark)
    if model is None:
        log.warning("No language model is set, so every post comes from its template")
    saved_posts = write_posts_once(
        post_drafts(spark, data_dir),
        model,
        resolve_output_dir(spark, output_dir),
        retry_templates=True,
    )
    return saved_posts.select(
        "store_id", "content_type", "lang", "item_name", "origin", "text"
    )


def daily_special_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily-special post in both languages for every item sold in any store."""
    return _build_post_drafts(
        posts.build_daily_specials(_data.read_sales(spark, data_dir)), data_dir
    ).select("item_name", "lang", "tag", "description", "text")


def dish_posts(
    spark: SparkSession,
    data_dir: str,
    dishes: DataFrame | Sequence[str] | None = None,
    languages: Sequence[str] = LANGUAGES,
    generator: TextGenerator | None = None,
) -> DataFrame:
    """Build daily-special posts for the given dishes, whether or not they have sales.

    ``dishes`` is a sequence of names or a DataFrame with an ``item_name`` column, and defaults to
    all dishes with a description. If ``generator`` is set, its responses replace the template text.
    """
    lookups = Inputs.without_sales(spark, data_dir)
    if isinstance(dishes, Sequence):
        dishes = spark.createDataFrame([(name,) for name in dishes], "item_name string")
    featured_items = posts.build_daily_specials(
        lookups.descriptions if dishes is None else dishes, languages
    )
    composed_posts = posts.compose_posts(
        featured_items, lookups.descriptions, lookups.wordings
    )
    if generator:
        composed_posts = stage(generate_posts(composed_posts, generator))
    return composed_posts.select("item_name", "asked_lang", "lang", "prompt", "text")


def weekly_top_seller_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each store's top-seller post using only its latest week of sales."""
    top_sellers = posts.select_weekly_top_sellers(
        _data.read_sales(spark, data_dir), BY_STORE
    )
    return _build_post_drafts(
        with_language(top_sellers, _data.outlets(spark, data_dir)), data_dir
    ).select("store_id", "week_end", "lang", "item_name", "sold", "text")


def undescribed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sold items that have no description for their posts, with their sales impact."""
    sales = _data.read_sales(spark, data_dir)
    return posts.find_undescribed_items(sales, _data.descriptions(spark, data_dir))


def _load_featured_items(spark: SparkSession, data_dir: str) -> DataFrame:
    stores = get_all_stores(
        _data.till_rows(spark, data_dir), _data.outlets(spark, data_dir)
    )
    sales = _data.read_sales(spark, data_dir)
    return posts.select_featured_items_for_audience(stores, sales, BY_STORE)


def _build_post_drafts(featured_items: DataFrame, data_dir: str) -> DataFrame:
    spark = featured_items.sparkSession
    return posts.compose_posts(
        featured_items,
        _data.descriptions(spark, data_dir),
        _data.wordings(spark, data_dir),
    )
